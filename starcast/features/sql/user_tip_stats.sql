-- The mean length and number of each user's tips.
SELECT user_id, avg(length(coalesce(text, ''))) AS user_tip_length_avg, count(*) AS user_tip_count
FROM tips GROUP BY user_id
