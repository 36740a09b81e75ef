-- The tip features of each business and each user.
SELECT side, entity_id, count(*) AS tip_count, avg(coalesce(likes, 0)) AS likes_avg,
       avg(length(coalesce(text, ''))) AS length_avg
FROM (SELECT *, unnest(['user', 'business']) AS side, unnest([user_id, business_id]) AS entity_id FROM tips)
GROUP BY side, entity_id
