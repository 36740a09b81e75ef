-- The profile that counts for each user.
SELECT * FROM users QUALIFY line_no = max(line_no) OVER (PARTITION BY user_id)
