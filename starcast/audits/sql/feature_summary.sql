-- The distribution of each feature over the training rows.
SELECT feature_name, count(*) AS row_count, count(*) FILTER (value = 0) AS zero_count, min(value) AS min_value,
       max(value) AS max_value, avg(value) AS mean_value, stddev_pop(value) AS std_value,
       min(value) = max(value) AS is_constant
FROM $feature_values WHERE dataset = 'train' GROUP BY feature_name
