-- Each user's and business's mean stars, plain and shrunk toward the global mean.
SELECT side, entity_id, count(*) AS rating_count, count(DISTINCT partner) AS partner_count, avg(stars) AS raw_mean,
       (SELECT avg(stars) FROM ratings_train) AS global_mean,
       (sum(stars) + 5 * (SELECT avg(stars) FROM ratings_train)) / (count(*) + 5) AS smoothed_mean
FROM (SELECT 'user' AS side, user_id AS entity_id, business_id AS partner, stars FROM ratings_train
      UNION ALL SELECT 'business', business_id, user_id, stars FROM ratings_train)
GROUP BY side, entity_id
