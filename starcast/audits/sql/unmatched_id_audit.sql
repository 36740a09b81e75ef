-- The rated ids without a profile, and the profile ids that differ only in case, outer space or quotes.
WITH mentions AS (
    SELECT unnest(['user', 'business']) AS side, unnest([user_id, business_id]) AS id, true AS is_rating
    FROM (FROM ratings_train UNION ALL FROM ratings_test)
    UNION ALL SELECT 'user', user_id, false FROM users
    UNION ALL SELECT 'business', business_id, false FROM businesses),
ids AS (
    SELECT side, id, count(*) FILTER (is_rating) AS rating_count, bool_or(NOT is_rating) AS has_profile,
           lower(regexp_replace(id, '^[\t-\r\x{85}\pZ"]+|[\t-\r\x{85}\pZ"]+\z', '', 'g')) AS spelling
    FROM mentions GROUP BY side, id)
SELECT a.side, a.id AS entity_id, a.rating_count, count(b.id) AS similar_ids,
       if(count(b.id) = 1, min(b.id), NULL) AS suggested_id
FROM ids a LEFT JOIN ids b ON b.has_profile AND a.side = b.side AND a.spelling = b.spelling
WHERE NOT a.has_profile GROUP BY a.side, a.id, a.rating_count
