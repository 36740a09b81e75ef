-- The status and required ids of every delivered JSON line.
SELECT line_no, kind, status, CASE WHEN status = 'ok' AND kind IN ('user', 'tip') THEN doc ->> 'user_id' END AS user_id,
       CASE WHEN status = 'ok' AND kind != 'user' THEN doc ->> 'business_id' END AS business_id
FROM $json_documents
