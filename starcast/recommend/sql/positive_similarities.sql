-- Every positive correlation between two businesses over at least three shared users.
WITH cells AS $business_rating_matrix
SELECT a.business_id, b.business_id AS neighbour_id, count(*) AS shared_users,
       round(corr(a.stars, b.stars), 9) AS similarity
FROM cells a JOIN cells b ON a.user_id = b.user_id AND a.business_id != b.business_id
GROUP BY a.business_id, b.business_id
HAVING count(*) >= 3 AND min(a.stars) < max(a.stars) AND min(b.stars) < max(b.stars) AND similarity > 0
