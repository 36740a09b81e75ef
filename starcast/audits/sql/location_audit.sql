-- The profile rows whose coordinates are unusable, or more than ten degrees from the heart of their state.
WITH hearts AS (
    SELECT state, floor(latitude) + 0.5 AS y, floor(longitude) + 0.5 AS x
    FROM $valid_locations WHERE state != '' AND abs(latitude) <= 90 AND abs(longitude) <= 180 GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, y, x) = 1),
judged AS (
    SELECT line_no, abs(latitude - y) <= 10 AND abs(abs(abs(longitude - x) - 180) - 180) <= 10 AS is_near,
           CASE WHEN latitude = 0 AND longitude = 0 THEN 'placeholder'
                WHEN NOT is_near AND abs(longitude - y) <= 10 AND abs(abs(abs(latitude - x) - 180) - 180) <= 10
                    THEN 'swapped'
                WHEN abs(latitude) > 90 OR abs(longitude) > 180 THEN 'off_globe'
                WHEN NOT is_near THEN 'far_from_state' ELSE 'none' END AS fault
    FROM $readable_locations LEFT JOIN hearts USING (state))
SELECT line_no, business_id, state, latitude, longitude, coalesce(fault, 'unreadable') AS fault
FROM businesses LEFT JOIN judged USING (line_no) WHERE fault IS DISTINCT FROM 'none'
