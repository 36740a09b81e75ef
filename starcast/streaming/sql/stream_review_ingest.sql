-- The last accepted version of each delivered review.
SELECT doc ->> 'review_id' AS review_id, line_no, doc ->> 'user_id' AS user_id, doc ->> 'business_id' AS business_id,
       try_cast(doc ->> 'stars' AS DOUBLE) AS stars, try_cast(doc ->> 'useful' AS BIGINT) AS useful,
       try_cast(doc ->> 'funny' AS BIGINT) AS funny, try_cast(doc ->> 'cool' AS BIGINT) AS cool, doc ->> 'text' AS text,
       CASE WHEN regexp_full_match(doc ->> 'posted_at', '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d')
            THEN try_cast(doc ->> 'posted_at' AS TIMESTAMP) END AS posted_at
FROM $json_documents WHERE kind = 'review' AND status = 'ok' AND json_type(doc, '/review_id') = 'VARCHAR'
QUALIFY line_no = max(line_no) OVER (PARTITION BY review_id)
