-- The number of valid locations in each postal code.
SELECT postal_code, count(*) AS postal_density FROM $valid_locations GROUP BY postal_code
