-- The gap in mean squared error between every two mean-based predictors, with its standard error over users.
WITH errors AS (
    SELECT line_no, user_id, unnest(['global_mean', 'user_mean', 'business_mean', 'baseline']) AS predictor,
           pow(unnest([global_mean, user_mean, business_mean, prediction]) - stars, 2) AS squared
    FROM $scored_ratings),
gaps AS (
    SELECT a.predictor AS predictor_a, b.predictor AS predictor_b, a.user_id, a.squared - b.squared AS gap,
           avg(gap) OVER (PARTITION BY a.predictor, b.predictor) AS mse_gap
    FROM errors a JOIN errors b ON a.line_no = b.line_no AND a.predictor < b.predictor),
users AS (
    SELECT predictor_a, predictor_b, user_id, any_value(mse_gap) AS mean, count(*) AS n, sum(gap - mse_gap) AS excess
    FROM gaps GROUP BY ALL)
SELECT *, coalesce(abs(mse_gap) > 1.96 * standard_error, false) AS is_significant
FROM (SELECT predictor_a, predictor_b, count(*) AS user_count, any_value(mean) AS mse_gap,
             sqrt(count(*) / nullif(count(*) - 1, 0) * sum(excess * excess)) / sum(n) AS standard_error
      FROM users GROUP BY ALL)
