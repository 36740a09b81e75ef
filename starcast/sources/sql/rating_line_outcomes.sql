-- The status and rating of every delivered CSV line that is not its file's header.
WITH judged AS (
    SELECT line_no, file_name, string_split(line, ',') AS fields,
           CASE WHEN len(fields) < 3 THEN 'too_few_fields'
                WHEN regexp_full_match(fields[3], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                     AND isfinite(try_cast(fields[3] AS DOUBLE)) THEN 'ok'
                ELSE 'bad_stars' END AS status
    FROM rating_lines QUALIFY line != arg_min(line, line_no) OVER (PARTITION BY file_name))
SELECT line_no, file_name, status, if(status = 'ok', fields[1], NULL) AS user_id,
       if(status = 'ok', fields[2], NULL) AS business_id,
       if(status = 'ok', try_cast(fields[3] AS DOUBLE), NULL) AS stars
FROM judged
