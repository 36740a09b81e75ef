-- The baseline's error on each business once all test ratings have arrived.
SELECT business_id, count(*) AS row_count, sqrt(avg(pow(prediction - stars, 2))) AS rmse,
       avg(prediction) AS mean_prediction, avg(stars) AS mean_stars,
       count(*) FILTER (round(abs(prediction - stars), 9) >= 2) AS large_error_count
FROM $scored_ratings GROUP BY business_id
