-- How each feature's test distribution differs from its training distribution.
WITH levels AS (
    SELECT *, count(*) FILTER (dataset = 'train') OVER up_to / count(*) FILTER (dataset = 'train') OVER whole
              - count(*) FILTER (dataset = 'test') OVER up_to / count(*) FILTER (dataset = 'test') OVER whole AS gap,
           min(rounded) FILTER (dataset = 'train') OVER whole AS low,
           max(rounded) FILTER (dataset = 'train') OVER whole AS high
    FROM (SELECT *, round(value, 9) AS rounded FROM $feature_values)
    WINDOW whole AS (PARTITION BY feature_name), up_to AS (PARTITION BY feature_name ORDER BY rounded))
SELECT feature_name, avg(value) FILTER (dataset = 'train') AS train_mean,
       avg(value) FILTER (dataset = 'test') AS test_mean,
       count(*) FILTER (rounded < low) AS below_range, count(*) FILTER (rounded > high) AS above_range,
       max(abs(gap)) AS ks_distance
FROM levels GROUP BY feature_name
