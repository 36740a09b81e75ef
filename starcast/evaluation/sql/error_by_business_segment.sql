-- The test error in each state and each category.
WITH scored AS $scored_ratings
SELECT dimension, segment, count(*) AS row_count, sqrt(avg(pow(prediction - stars, 2))) AS rmse,
       avg(prediction) AS mean_prediction, avg(stars) AS mean_stars
FROM (SELECT 'state' AS dimension, coalesce(state, '') AS segment, prediction, scored.stars
      FROM scored LEFT JOIN $last_businesses USING (business_id)
      UNION ALL
      SELECT 'category', coalesce(category, ''), prediction, stars
      FROM scored LEFT JOIN (SELECT * FROM $business_categories WHERE category != '') USING (business_id))
GROUP BY ALL
