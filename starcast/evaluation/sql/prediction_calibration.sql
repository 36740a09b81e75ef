-- Predicted against true stars in bins of half a star.
SELECT floor(round(2 * prediction, 9))::INT AS bin_no, count(*) AS row_count, avg(prediction) AS mean_prediction,
       avg(stars) AS mean_stars, sqrt(avg(pow(prediction - stars, 2))) AS rmse,
       sqrt(avg(pow(least(5, greatest(1, prediction)) - stars, 2))) AS clipped_rmse
FROM $scored_ratings GROUP BY ALL
