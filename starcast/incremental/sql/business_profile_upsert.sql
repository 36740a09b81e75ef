-- The business profiles after the delivery is merged in.
WITH delivered AS (
    SELECT doc ->> 'business_id' AS business_id, arg_max(doc, line_no) AS record
    FROM $json_documents WHERE kind = 'business' AND status = 'ok' GROUP BY 1)
SELECT business_id, 'kept' AS outcome, name, stars, review_count, is_open, categories, state, postal_code
FROM $last_businesses ANTI JOIN delivered USING (business_id)
UNION ALL
SELECT business_id, if(business_id IN (SELECT business_id FROM businesses), 'replaced', 'inserted'), record ->> 'name',
       try_cast(record ->> 'stars' AS DOUBLE), try_cast(record ->> 'review_count' AS BIGINT),
       try_cast(record ->> 'is_open' AS BIGINT), record ->> 'categories', record ->> 'state', record ->> 'postal_code'
FROM delivered
