-- Every training and test rating with the state, postal code, density and state average of its business.
WITH located AS $valid_locations,
placed AS (
    SELECT dataset, r.line_no, user_id, business_id, r.stars,
           coalesce(state, '') AS state, coalesce(postal_code, '') AS postal_code
    FROM (SELECT 'train' AS dataset, * FROM ratings_train UNION ALL SELECT 'test', * FROM ratings_test) r
    LEFT JOIN (SELECT * FROM located QUALIFY line_no = max(line_no) OVER (PARTITION BY business_id))
           USING (business_id))
SELECT placed.*, coalesce(postal_density, 0) AS postal_density,
       if(EXISTS (FROM located), coalesce(state_avg_stars, 0), 0) AS state_avg_stars
FROM placed LEFT JOIN $postal_density USING (postal_code) LEFT JOIN $state_avg_stars USING (state)
