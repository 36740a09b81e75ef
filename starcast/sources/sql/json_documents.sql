-- Every delivered JSON line with its status and, if it is valid JSON, its document.
SELECT line_no, kind, doc,
       CASE WHEN kind NOT IN ('user', 'business', 'checkin', 'review', 'tip', 'photo') THEN 'unknown_kind'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN kind IN ('user', 'tip') AND json_type(doc, '/user_id') IS DISTINCT FROM 'VARCHAR'
              OR kind != 'user' AND json_type(doc, '/business_id') IS DISTINCT FROM 'VARCHAR'
              OR kind = 'checkin' AND json_type(doc, '/time') IS DISTINCT FROM 'OBJECT' THEN 'missing_field'
            ELSE 'ok' END AS status
FROM (SELECT *, try_cast(line AS JSON) AS doc FROM json_lines)
