-- The ids that come more than once, and how many versions they have.
SELECT source_name, entity_id, count(*) AS row_count, count(DISTINCT content) AS version_count,
       min(line_no) AS first_line_no, max(line_no) AS kept_line_no
FROM (SELECT 'users' AS source_name, user_id AS entity_id, line_no,
             json_array(*COLUMNS(* EXCLUDE (line_no)))::VARCHAR AS content FROM users
      UNION ALL
      SELECT 'businesses', business_id, line_no, json_array(*COLUMNS(* EXCLUDE (line_no)))::VARCHAR FROM businesses
      UNION ALL
      SELECT 'checkins', business_id, line_no, to_json(list_sort(map_entries("time")))::VARCHAR FROM checkins)
GROUP BY ALL HAVING count(*) > 1
