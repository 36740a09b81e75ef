-- The gain of each user's predicted top ten as a share of the best possible.
WITH ranked AS (
    SELECT user_id, business_id, stars,
           row_number() OVER (PARTITION BY user_id ORDER BY round(prediction, 9) DESC, business_id) AS place,
           row_number() OVER (PARTITION BY user_id ORDER BY stars DESC) AS best_place
    FROM (SELECT * FROM $scored_ratings QUALIFY line_no = max(line_no) OVER (PARTITION BY user_id, business_id)))
SELECT user_id, count(*) AS business_count, arg_min(business_id, place) AS top_business_id,
       sum(stars / log2(place + 1)) FILTER (place <= 10)
       / sum(stars / log2(best_place + 1)) FILTER (best_place <= 10) AS ndcg
FROM ranked GROUP BY user_id HAVING count(*) >= 2
