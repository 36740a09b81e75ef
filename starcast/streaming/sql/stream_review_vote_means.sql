-- The mean votes of each business's distinct reviews.
SELECT business_id, count(*) AS review_count, avg(coalesce(useful, 0)) AS review_useful_avg,
       avg(coalesce(funny, 0)) AS review_funny_avg, avg(coalesce(cool, 0)) AS review_cool_avg
FROM (SELECT DISTINCT * FROM reviews) GROUP BY business_id
