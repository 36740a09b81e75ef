-- Smoothed means for each training row from the other two folds.
SELECT line_no, user_id, business_id, fold,
       user_count, (user_sum + 5 * prior) / (user_count + 5) AS user_mean,
       business_count, (business_sum + 5 * prior) / (business_count + 5) AS business_mean
FROM $other_fold_totals
