-- The figures of each user's last profile, and their number of records.
SELECT user_id, line_no, record_count, user_avg_stars, user_review_count, user_fans, user_useful, user_funny, user_cool
FROM $user_profile
JOIN (SELECT user_id, max(line_no) AS line_no, count(*) AS record_count FROM users GROUP BY user_id) USING (user_id)
