-- Each state's reviews per month, over the trailing twelve months and a year before.
WITH months AS (
    SELECT coalesce(state, '') AS state, date_trunc('month', posted_at)::DATE AS month_start,
           count(*) AS review_count, sum(r.stars) AS total
    FROM (SELECT DISTINCT * FROM reviews WHERE posted_at IS NOT NULL AND NOT isnan(stars)) r
    LEFT JOIN $last_businesses USING (business_id)
    GROUP BY 1, 2)
SELECT m.state, m.month_start, m.review_count, m.total / m.review_count AS mean_stars,
       sum(t.review_count)::BIGINT AS trailing_count, sum(t.total) / sum(t.review_count) AS trailing_mean_stars,
       y.total / y.review_count AS year_ago_mean_stars
FROM months m
JOIN months t ON t.state = m.state AND date_diff('month', t.month_start, m.month_start) BETWEEN 0 AND 11
LEFT JOIN months y ON y.state = m.state AND y.month_start = m.month_start - INTERVAL 12 MONTH
GROUP BY ALL
