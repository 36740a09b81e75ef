-- Each business's distinct reviews and its tips per calendar month.
SELECT business_id, date_trunc('month', posted_at)::DATE AS month_start, count(review_id) AS review_count,
       count(*) - count(review_id) AS tip_count, avg(stars) FILTER (NOT isnan(stars)) AS mean_stars
FROM (SELECT DISTINCT * FROM reviews UNION ALL BY NAME SELECT * FROM tips)
WHERE posted_at IS NOT NULL GROUP BY ALL
