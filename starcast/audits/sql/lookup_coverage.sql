-- The training and test rows, and their distinct ids, that each feature source does not know.
WITH known AS (
    SELECT 'user_profile' AS source_name, user_id AS id FROM users
    UNION SELECT 'user_tips', user_id FROM tips
    UNION SELECT 'business_profile', business_id FROM businesses
    UNION SELECT 'business_tips', business_id FROM tips
    UNION SELECT 'reviews', business_id FROM reviews
    UNION SELECT 'checkins', business_id FROM checkins
    UNION SELECT 'photos', business_id FROM photos
    UNION SELECT 'location', business_id FROM $valid_locations),
wanted AS (
    SELECT *, unnest(['user_profile', 'user_tips', 'business_profile', 'business_tips',
                      'reviews', 'checkins', 'photos', 'location']) AS source_name
    FROM (SELECT 'train' AS dataset, * FROM ratings_train UNION ALL SELECT 'test', * FROM ratings_test))
SELECT dataset, w.source_name, count(*) AS row_count, count(*) FILTER (k.id IS NULL) AS missing_rows,
       count(DISTINCT w.id) FILTER (k.id IS NULL) AS missing_ids
FROM (SELECT *, if(source_name LIKE 'user%', user_id, business_id) AS id FROM wanted) w
LEFT JOIN known k ON k.source_name = w.source_name AND k.id = w.id
GROUP BY ALL
