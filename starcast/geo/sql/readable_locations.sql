-- The profile rows whose coordinates are finite decimal numbers.
SELECT line_no, business_id, y AS latitude, x AS longitude,
       coalesce(state, '') AS state, coalesce(postal_code, '') AS postal_code, stars
FROM (SELECT *, try_cast(latitude AS DOUBLE) AS y, try_cast(longitude AS DOUBLE) AS x FROM businesses
      WHERE regexp_full_match(latitude, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND regexp_full_match(longitude, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'))
WHERE isfinite(y) AND isfinite(x)
