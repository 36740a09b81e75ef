-- The distinct businesses that each user rated.
SELECT user_id, count(DISTINCT business_id) AS business_count, list_sort(list(DISTINCT business_id)) AS business_ids
FROM ratings_train GROUP BY user_id
