-- Each training rating with its fold, and the totals of its ids and the mean stars in the other two folds.
WITH folded AS (SELECT *, (ntile(3) OVER (ORDER BY line_no) - 1)::INT AS fold FROM ratings_train),
rest AS (SELECT *, unnest(list_filter([0, 1, 2], lambda other: other != fold)) AS held FROM folded)
SELECT folded.*, prior, coalesce(u.n, 0) AS user_count, coalesce(u.total, 0) AS user_sum,
       coalesce(b.n, 0) AS business_count, coalesce(b.total, 0) AS business_sum
FROM folded
LEFT JOIN (SELECT held AS fold, avg(stars) AS prior FROM rest GROUP BY held) USING (fold)
LEFT JOIN (SELECT held AS fold, user_id, count(*) AS n, sum(stars) AS total FROM rest GROUP BY held, user_id) u
       USING (fold, user_id)
LEFT JOIN (SELECT held AS fold, business_id, count(*) AS n, sum(stars) AS total FROM rest GROUP BY held, business_id) b
       USING (fold, business_id)
