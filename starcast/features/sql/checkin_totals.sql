-- Each business's number of check-in records, and the visits in the last one.
SELECT business_id, count(*) AS checkin_count,
       arg_max(coalesce(list_sum(map_values("time")), 0), line_no)::BIGINT AS checkin_total
FROM checkins GROUP BY business_id
