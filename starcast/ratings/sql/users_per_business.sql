-- The distinct users who rated each business.
SELECT business_id, count(DISTINCT user_id) AS user_count, list_sort(list(DISTINCT user_id)) AS user_ids
FROM ratings_train GROUP BY business_id
