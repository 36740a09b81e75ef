-- Each month's error when its reviews are predicted from the smoothed means of all earlier months.
WITH usable AS (
    SELECT DISTINCT review_id, user_id, business_id, stars, date_trunc('month', posted_at)::DATE AS month_start
    FROM reviews WHERE posted_at IS NOT NULL AND isfinite(stars)),
history AS (
    SELECT m.month_start, h.user_id, h.business_id, h.stars
    FROM (SELECT DISTINCT month_start FROM usable) m JOIN usable h ON h.month_start < m.month_start),
overall AS (SELECT month_start, count(*) AS history_count, avg(stars) AS m FROM history GROUP BY ALL),
by_user AS (SELECT month_start, user_id, count(*) AS n, sum(stars) AS total FROM history GROUP BY ALL),
by_business AS (SELECT month_start, business_id, count(*) AS n, sum(stars) AS total FROM history GROUP BY ALL)
SELECT month_start, count(*) AS review_count, history_count,
       count(*) FILTER (u.n IS NULL) AS cold_user_rows, count(*) FILTER (b.n IS NULL) AS cold_business_rows,
       sqrt(avg(pow(coalesce((u.total + 5 * m) / (u.n + 5), m) + coalesce((b.total + 5 * m) / (b.n + 5), m)
                    - m - stars, 2))) AS rmse,
       sqrt(avg(pow(m - stars, 2))) AS global_mean_rmse
FROM usable JOIN overall USING (month_start)
LEFT JOIN by_user u USING (month_start, user_id)
LEFT JOIN by_business b USING (month_start, business_id)
GROUP BY month_start, history_count
