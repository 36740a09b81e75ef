-- The activity features of the four tables extended by the delivery.
WITH delivered AS (
    SELECT kind, true AS is_added, line_no, doc ->> 'business_id' AS business_id,
           try_cast(doc ->> 'useful' AS DECIMAL(38, 12))::DOUBLE AS useful,
           try_cast(doc ->> 'funny' AS DECIMAL(38, 12))::DOUBLE AS funny,
           try_cast(doc ->> 'cool' AS DECIMAL(38, 12))::DOUBLE AS cool,
           try_cast(doc ->> 'likes' AS DECIMAL(38, 12))::DOUBLE AS likes,
           doc ->> 'text' AS text, doc ->> 'label' AS label,
           list_sum([try_cast(visits AS BIGINT) FOR visits IN json_extract_string(doc, '$.time.*')]) AS visits
    FROM $json_documents WHERE status = 'ok' AND kind IN ('review', 'tip', 'photo', 'checkin')),
activity AS (
    FROM delivered
    UNION ALL BY NAME SELECT 'review' AS kind, business_id, useful, funny, cool FROM reviews
    UNION ALL BY NAME SELECT 'tip' AS kind, business_id, likes, text FROM tips
    UNION ALL BY NAME SELECT 'photo' AS kind, business_id, label FROM photos
    UNION ALL BY NAME
    SELECT 'checkin' AS kind, false AS is_added, line_no, business_id, list_sum(map_values("time")) AS visits
    FROM checkins)
SELECT business_id, coalesce(COLUMNS(* EXCLUDE (business_id)), 0) FROM (
    SELECT business_id, count(*) FILTER (is_added) AS added_count,
           avg(coalesce(useful, 0)) FILTER (kind = 'review') AS review_useful_avg,
           avg(coalesce(funny, 0)) FILTER (kind = 'review') AS review_funny_avg,
           avg(coalesce(cool, 0)) FILTER (kind = 'review') AS review_cool_avg,
           (last(visits ORDER BY is_added, line_no) FILTER (kind = 'checkin'))::BIGINT AS checkin_total,
           avg(coalesce(likes, 0)) FILTER (kind = 'tip') AS biz_tip_likes_avg,
           avg(length(coalesce(text, ''))) FILTER (kind = 'tip') AS biz_tip_length_avg,
           count(*) FILTER (kind = 'tip') AS biz_tip_count, count(*) FILTER (kind = 'photo') AS photo_count,
           avg(if(label = 'food', 1, 0)) FILTER (kind = 'photo') AS photo_food_share,
           avg(if(label = 'interior', 1, 0)) FILTER (kind = 'photo') AS photo_interior_share,
           avg(if(label = 'exterior', 1, 0)) FILTER (kind = 'photo') AS photo_exterior_share,
           avg(if(label = 'drink', 1, 0)) FILTER (kind = 'photo') AS photo_drink_share,
           avg(if(label = 'menu', 1, 0)) FILTER (kind = 'photo') AS photo_menu_share
    FROM activity GROUP BY business_id)
