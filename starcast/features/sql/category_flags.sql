-- The category count and the seven category flags of each business.
SELECT business_id, count(category) AS category_count,
       count(*) FILTER (category = 'Restaurants') AS is_restaurants, count(*) FILTER (category = 'Bars') AS is_bars,
       count(*) FILTER (category = 'Fast Food') AS is_fast_food,
       count(*) FILTER (category = 'Coffee & Tea') AS is_coffee_tea, count(*) FILTER (category = 'Food') AS is_food,
       count(*) FILTER (category = 'Nightlife') AS is_nightlife, count(*) FILTER (category = 'Shopping') AS is_shopping
FROM $last_businesses LEFT JOIN $business_categories USING (business_id)
GROUP BY business_id
