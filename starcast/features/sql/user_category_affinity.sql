-- Each user's mean stars in each flagged category, shrunk toward their own mean.
SELECT user_id, category, count(*) AS rating_count, user_mean,
       (sum(stars) + 5 * user_mean) / (count(*) + 5) AS category_mean
FROM (SELECT *, avg(stars) OVER (PARTITION BY user_id) AS user_mean FROM ratings_train)
JOIN $business_categories USING (business_id)
WHERE category IN ('Restaurants', 'Bars', 'Fast Food', 'Coffee & Tea', 'Food', 'Nightlife', 'Shopping')
GROUP BY user_id, category, user_mean
