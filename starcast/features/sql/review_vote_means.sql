-- The mean votes of each business's reviews.
SELECT business_id, avg(coalesce(useful, 0)) AS review_useful_avg, avg(coalesce(funny, 0)) AS review_funny_avg,
       avg(coalesce(cool, 0)) AS review_cool_avg
FROM reviews GROUP BY business_id
