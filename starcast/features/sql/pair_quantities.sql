-- Every training and test rating with all features but the cluster number.
SELECT *, user_avg_stars * (biz_stars / greatest(1, biz_review_count)) AS rating_interaction,
       biz_stars * state_avg_stars / greatest(1, abs(biz_stars - state_avg_stars)) AS geo_interaction
FROM (SELECT dataset, user_id, business_id, line_no,
             coalesce(COLUMNS(* EXCLUDE (dataset, user_id, business_id, line_no, state, postal_code)), 0)::DOUBLE
      FROM (SELECT * FROM $pair_locations
            LEFT JOIN $user_feature_table USING (user_id)
            LEFT JOIN $business_feature_table USING (business_id)))
