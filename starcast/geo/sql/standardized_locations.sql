-- The valid locations with the z-scores of their coordinates.
SELECT * EXCLUDE (stars),
       (latitude - avg(latitude) OVER ()) / coalesce(nullif(stddev_pop(latitude) OVER (), 0), 1) AS latitude_z,
       (longitude - avg(longitude) OVER ()) / coalesce(nullif(stddev_pop(longitude) OVER (), 0), 1) AS longitude_z
FROM $valid_locations
