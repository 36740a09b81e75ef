-- The baseline's error on each fold under six strengths of shrinkage.
WITH errors AS (
    SELECT w, fold, (user_sum + w * prior) / (user_count + w) + (business_sum + w * prior) / (business_count + w)
                    - prior - stars AS miss
    FROM (SELECT *, unnest([1, 2, 5, 10, 20, 50]) AS w FROM $other_fold_totals)),
folds AS (
    SELECT w AS prior_weight, fold, count(*) AS row_count, sqrt(avg(miss * miss)) AS rmse FROM errors GROUP BY ALL),
scored AS (SELECT *, avg(rmse) OVER (PARTITION BY prior_weight) AS cv_rmse FROM folds)
SELECT *, rank() OVER (ORDER BY round(cv_rmse, 9), prior_weight) = 1 AS is_best FROM scored
