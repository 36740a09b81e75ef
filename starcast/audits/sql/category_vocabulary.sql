-- Every category with its businesses, their ratings and their mean stars.
SELECT category, count(DISTINCT business_id) AS business_count, count(stars) AS rating_count, avg(stars) AS mean_stars,
       category IN ('Restaurants', 'Bars', 'Fast Food', 'Coffee & Tea', 'Food', 'Nightlife', 'Shopping') AS is_flagged
FROM $business_categories LEFT JOIN ratings_train USING (business_id)
WHERE category != '' GROUP BY category
