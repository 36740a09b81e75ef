-- Each test rating predicted from the user's ratings of similar businesses.
WITH cells AS $business_rating_matrix,
means AS (
    SELECT business_id, (sum(stars) + 5 * (SELECT avg(stars) FROM cells)) / (count(*) + 5) AS mean
    FROM cells GROUP BY business_id),
lifts AS (
    SELECT t.line_no, count(*) AS n, sum(similarity * (c.stars - m.mean)) / sum(similarity) AS lift
    FROM ratings_test t
    JOIN cells c ON c.user_id = t.user_id
    JOIN $positive_similarities s ON s.business_id = t.business_id AND s.neighbour_id = c.business_id
    JOIN means m ON m.business_id = c.business_id
    GROUP BY t.line_no)
SELECT line_no, user_id, business_id, coalesce(n, 0) AS neighbour_count,
       coalesce(mean, (SELECT avg(stars) FROM cells)) + coalesce(lift, 0) AS prediction
FROM ratings_test LEFT JOIN means USING (business_id) LEFT JOIN lifts USING (line_no)
