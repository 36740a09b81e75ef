-- The ten profile features of each user.
SELECT user_id, if(isnan(average_stars), 0, coalesce(average_stars, 0)) AS user_avg_stars,
       coalesce(review_count, 0)::DOUBLE AS user_review_count, coalesce(fans, 0)::DOUBLE AS user_fans,
       coalesce(useful, 0)::DOUBLE AS user_useful, coalesce(funny, 0)::DOUBLE AS user_funny,
       coalesce(cool, 0)::DOUBLE AS user_cool,
       if(elite != '', len(string_split(elite, ',')), 0) AS user_elite_count,
       if(friends != '', len(string_split(friends, ',')), 0) AS user_friend_count,
       coalesce(list_sum([compliment_hot, compliment_more, compliment_profile, compliment_cute, compliment_list,
                          compliment_note, compliment_plain, compliment_cool, compliment_funny, compliment_writer,
                          compliment_photos]), 0)::BIGINT AS user_compliments,
       coalesce(CASE WHEN regexp_full_match(member_since, '\d{4}-\d\d?-\d\d?') AND member_since NOT LIKE '0000%'
                     THEN (DATE '2020-01-01' - try_cast(member_since AS DATE)) / 365.25::DOUBLE END,
                0) AS user_membership_years
FROM $last_users
