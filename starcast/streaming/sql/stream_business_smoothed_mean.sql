-- Each business's smoothed mean once all ratings have arrived.
SELECT business_id, count(*) AS rating_count, sum(stars) AS star_sum,
       (SELECT avg(stars) FROM ratings_train) AS global_mean,
       (sum(stars) + 5 * (SELECT avg(stars) FROM ratings_train)) / (count(*) + 5) AS smoothed_mean
FROM ratings_train GROUP BY business_id
