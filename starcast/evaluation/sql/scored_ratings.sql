-- Every test rating with the baseline's prediction, its parts, and the number of test rows of its pair.
WITH means AS $smoothed_means
SELECT t.*, coalesce(u.rating_count, 0) AS user_count, coalesce(b.rating_count, 0) AS business_count,
       coalesce(u.smoothed_mean, global_mean) AS user_mean, coalesce(b.smoothed_mean, global_mean) AS business_mean,
       user_mean + business_mean - global_mean AS prediction,
       count(*) OVER (PARTITION BY t.user_id, t.business_id) AS pair_rows
FROM (SELECT *, (SELECT avg(stars) FROM ratings_train) AS global_mean FROM ratings_test) t
LEFT JOIN means u ON u.user_id = t.user_id
LEFT JOIN means b ON b.business_id = t.business_id
