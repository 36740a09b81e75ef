-- The correlation of every two of the features and the stars over the training rows.
WITH variables AS (
    SELECT line_no, feature_name AS name, value FROM $feature_values WHERE dataset = 'train'
    UNION ALL SELECT line_no, 'stars', stars FROM ratings_train)
SELECT a.name AS name_a, b.name AS name_b,
       CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
            THEN corr(a.value, b.value) END AS correlation
FROM variables a JOIN variables b ON a.line_no = b.line_no AND a.name < b.name
GROUP BY a.name, b.name
