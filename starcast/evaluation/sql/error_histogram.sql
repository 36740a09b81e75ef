-- The test predictions in five ranges of absolute error.
SELECT error_range, count(line_no) AS row_count, coalesce(sum(pair_rows), 0)::BIGINT AS joined_count
FROM (VALUES (0, '0-1'), (1, '1-2'), (2, '2-3'), (3, '3-4'), (4, '4+')) ranges(low, error_range)
LEFT JOIN $scored_ratings ON least(floor(round(abs(prediction - stars), 9)), 4) = low
GROUP BY error_range
