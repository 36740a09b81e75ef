-- The distinct users who rated each business, in sorted pages of a thousand.
SELECT business_id, (place - 1) // 1000 + 1 AS page_no, count(*) AS user_count, list_sort(list(user_id)) AS user_ids
FROM (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY user_id) AS place
      FROM (SELECT DISTINCT business_id, user_id FROM ratings_train))
GROUP BY business_id, page_no
