-- The other businesses within one kilometre of each business, by the haversine formula.
WITH places AS (
    SELECT * FROM (SELECT * FROM $valid_locations QUALIFY line_no = max(line_no) OVER (PARTITION BY business_id))
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180)
SELECT a.business_id, count(*) - 1 AS nearby_count,
       avg(b.stars) FILTER (a.business_id != b.business_id AND NOT isnan(b.stars)) AS nearby_avg_stars
FROM places a JOIN places b ON b.latitude BETWEEN a.latitude - 0.01 AND a.latitude + 0.01
WHERE 2 * 6371 * asin(least(1, sqrt(
          pow(sin(radians(b.latitude - a.latitude) / 2), 2)
          + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
      ))) <= 1
GROUP BY a.business_id
