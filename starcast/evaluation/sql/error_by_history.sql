-- The test error by bands of the user's and the business's numbers of training ratings.
SELECT CASE WHEN user_count >= 20 THEN '20+' WHEN user_count >= 5 THEN '5-19'
            WHEN user_count >= 1 THEN '1-4' ELSE '0' END AS user_band,
       CASE WHEN business_count >= 20 THEN '20+' WHEN business_count >= 5 THEN '5-19'
            WHEN business_count >= 1 THEN '1-4' ELSE '0' END AS business_band,
       count(*) AS row_count, sqrt(avg(pow(prediction - stars, 2))) AS rmse,
       avg(prediction) AS mean_prediction, avg(stars) AS mean_stars
FROM $scored_ratings GROUP BY ALL
