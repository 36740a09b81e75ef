-- The pairs of businesses with at least five raters each and a Jaccard similarity of at least one half.
WITH members AS (
    SELECT business_id, user_id, count(*) OVER (PARTITION BY business_id) AS size
    FROM $business_rating_matrix QUALIFY size >= 5)
SELECT a.business_id AS business_a, b.business_id AS business_b, count(*) AS shared_users,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM members a JOIN members b ON a.user_id = b.user_id AND a.business_id < b.business_id
GROUP BY a.business_id, b.business_id, a.size, b.size HAVING jaccard >= 0.5
