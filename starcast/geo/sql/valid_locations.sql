-- The profile rows with readable coordinates other than the placeholder (0, 0).
SELECT * FROM $readable_locations WHERE latitude != 0 OR longitude != 0
