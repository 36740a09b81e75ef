-- The last rating and the number of ratings of each pair.
SELECT business_id, user_id, arg_max(stars, line_no) AS stars, count(*) AS rating_count
FROM ratings_train GROUP BY business_id, user_id
