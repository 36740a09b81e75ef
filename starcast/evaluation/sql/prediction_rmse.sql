-- The test error of four mean-based predictors, row by row and matched by pair.
SELECT predictor, count(*) FILTER (p.line_no = a.line_no) AS row_count,
       sqrt(avg(pow(guess - a.stars, 2)) FILTER (p.line_no = a.line_no)) AS rmse,
       avg(abs(guess - a.stars)) FILTER (p.line_no = a.line_no) AS mae,
       count(*) AS joined_count, sqrt(avg(pow(guess - a.stars, 2))) AS joined_rmse
FROM (SELECT *, unnest(['global_mean', 'user_mean', 'business_mean', 'baseline']) AS predictor,
             unnest([global_mean, user_mean, business_mean, prediction]) AS guess
      FROM $scored_ratings) p
JOIN ratings_test a USING (user_id, business_id)
GROUP BY predictor
