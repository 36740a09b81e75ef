-- The mean stars of all profile rows in each state.
SELECT coalesce(state, '') AS state, count(*) AS row_count,
       avg(if(isnan(stars), 0, coalesce(stars, 0))) AS state_avg_stars
FROM businesses GROUP BY 1
