-- The 25 features of every business that has a profile or any activity.
SELECT business_id, coalesce(COLUMNS(* EXCLUDE (business_id)), 0)
FROM (SELECT * FROM $review_vote_means
      FULL JOIN $business_profile USING (business_id)
      FULL JOIN (SELECT business_id, checkin_total FROM $checkin_totals) USING (business_id)
      FULL JOIN $business_tip_stats USING (business_id)
      FULL JOIN $photo_label_mix USING (business_id)
      FULL JOIN $category_flags USING (business_id))
