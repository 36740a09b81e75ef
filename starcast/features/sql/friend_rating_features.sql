-- How the friends of each test pair's user rated its business.
WITH friendships AS (
    SELECT DISTINCT user_id, regexp_replace(piece, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+\z', '', 'g') AS friend_id
    FROM (SELECT user_id, unnest(string_split(friends, ',')) AS piece FROM $last_users)
    WHERE friend_id NOT IN ('', 'None', user_id))
SELECT t.line_no, t.user_id, t.business_id, count(f.friend_id) AS friend_count,
       count(m.stars) AS rating_friend_count, avg(m.stars) AS friend_mean_stars
FROM ratings_test t
LEFT JOIN friendships f ON f.user_id = t.user_id
LEFT JOIN $business_rating_matrix m ON m.user_id = f.friend_id AND m.business_id = t.business_id
GROUP BY ALL
