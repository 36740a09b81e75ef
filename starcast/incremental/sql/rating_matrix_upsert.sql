-- The rating matrix after the delivery is merged in.
SELECT business_id, user_id, coalesce(d.stars, s.stars) AS stars, s.stars AS previous_stars,
       CASE WHEN d.stars IS NULL THEN 'kept' WHEN s.stars IS NULL THEN 'inserted'
            WHEN d.stars = s.stars THEN 'unchanged' ELSE 'updated' END AS outcome
FROM $business_rating_matrix s
FULL JOIN (SELECT business_id, user_id, arg_max(stars, line_no) AS stars
           FROM $rating_line_outcomes WHERE status = 'ok' GROUP BY business_id, user_id) d USING (business_id, user_id)
