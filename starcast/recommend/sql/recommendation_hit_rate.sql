-- Per state, how many of its users' liked test businesses their top ten name, and how many businesses the lists reach.
WITH lists AS $top_recommendations,
targets AS (
    SELECT user_id, business_id FROM ratings_test ANTI JOIN ratings_train USING (user_id, business_id)
    GROUP BY ALL HAVING arg_max(stars, line_no) >= 4),
judged AS (
    SELECT user_id, count(*) AS targets, count(state) AS hits
    FROM targets LEFT JOIN lists USING (user_id, business_id) GROUP BY user_id)
SELECT u.state, count(*) AS user_count, count(targets) AS judged_users, coalesce(sum(hits), 0)::BIGINT AS hit_count,
       avg((hits > 0)::DOUBLE) AS hit_rate, avg(hits / targets) AS mean_recall,
       (SELECT count(*) FROM $last_businesses b WHERE b.state = u.state AND is_open = 1) AS open_businesses,
       (SELECT count(DISTINCT business_id) FROM lists WHERE lists.state = u.state) AS recommended_businesses
FROM (SELECT DISTINCT user_id, state FROM lists) u LEFT JOIN judged USING (user_id)
GROUP BY u.state
