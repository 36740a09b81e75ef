-- The profile that counts for each business.
SELECT * FROM businesses QUALIFY line_no = max(line_no) OVER (PARTITION BY business_id)
