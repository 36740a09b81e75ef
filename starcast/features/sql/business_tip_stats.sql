-- The mean likes, mean length and number of each business's tips.
SELECT business_id, avg(coalesce(likes, 0)) AS biz_tip_likes_avg,
       avg(length(coalesce(text, ''))) AS biz_tip_length_avg, count(*) AS biz_tip_count
FROM tips GROUP BY business_id
