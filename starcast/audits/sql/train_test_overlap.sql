-- The test pairs that also occur among the training ratings or the reviews.
SELECT user_id, business_id, test_rows, coalesce(rating_count, 0) AS train_rows, coalesce(written, 0) AS review_count,
       test_stars, stars AS train_stars, coalesce(test_stars = stars, false) AS same_stars
FROM (SELECT user_id, business_id, count(*) AS test_rows, arg_max(stars, line_no) AS test_stars
      FROM ratings_test GROUP BY ALL)
LEFT JOIN $business_rating_matrix USING (user_id, business_id)
LEFT JOIN (SELECT user_id, business_id, count(DISTINCT review_id) AS written FROM reviews GROUP BY ALL)
       USING (user_id, business_id)
WHERE rating_count IS NOT NULL OR written IS NOT NULL
