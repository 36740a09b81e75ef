-- The rating statistics of the training ratings and the delivery together.
WITH ratings AS (
    SELECT user_id, business_id, stars, false AS is_added FROM ratings_train
    UNION ALL SELECT user_id, business_id, stars, true FROM $rating_line_outcomes WHERE status = 'ok')
SELECT side, entity_id, count(*) AS rating_count, count(*) FILTER (is_added) AS added_count,
       (SELECT avg(stars) FROM ratings) AS global_mean,
       (sum(stars) + 5 * (SELECT avg(stars) FROM ratings)) / (count(*) + 5) AS smoothed_mean
FROM (SELECT *, unnest(['user', 'business']) AS side, unnest([user_id, business_id]) AS entity_id FROM ratings)
GROUP BY side, entity_id
