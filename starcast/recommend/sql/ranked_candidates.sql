-- Each user's unrated open businesses of their home state, ranked by smoothed mean.
WITH profiles AS $last_businesses, means AS $smoothed_means,
homes AS (
    SELECT user_id, state, (SELECT avg(stars) FROM ratings_train) AS global_mean
    FROM ratings_train JOIN profiles USING (business_id) WHERE state != '' GROUP BY user_id, state
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, state) = 1)
SELECT h.user_id,
       row_number() OVER (PARTITION BY h.user_id
                          ORDER BY round(coalesce(b.smoothed_mean, global_mean), 9) DESC, p.business_id)::INT
           AS rank_no,
       p.business_id, h.state, u.smoothed_mean + coalesce(b.smoothed_mean, global_mean) - global_mean AS prediction
FROM homes h
JOIN profiles p ON p.state = h.state AND p.is_open = 1
JOIN means u ON u.user_id = h.user_id
LEFT JOIN means b ON b.business_id = p.business_id
ANTI JOIN ratings_train r ON r.user_id = h.user_id AND r.business_id = p.business_id
