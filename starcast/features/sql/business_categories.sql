-- The distinct stripped pieces of each business's category list, empty pieces included.
SELECT DISTINCT business_id, regexp_replace(piece, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+\z', '', 'g') AS category
FROM (SELECT business_id, unnest(string_split(categories, ',')) AS piece FROM $last_businesses WHERE categories != '')
