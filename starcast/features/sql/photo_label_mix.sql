-- The number of each business's photos and the share of each known label.
SELECT business_id, count(*) AS photo_count, count(*) FILTER (label = 'food') / count(*) AS photo_food_share,
       count(*) FILTER (label = 'interior') / count(*) AS photo_interior_share,
       count(*) FILTER (label = 'exterior') / count(*) AS photo_exterior_share,
       count(*) FILTER (label = 'drink') / count(*) AS photo_drink_share,
       count(*) FILTER (label = 'menu') / count(*) AS photo_menu_share
FROM photos GROUP BY business_id
