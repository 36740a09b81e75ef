-- What each profile claims, next to its training ratings.
SELECT side, entity_id, if(isnan(claimed), NULL, claimed) AS profile_stars, review_count AS profile_count,
       coalesce(rating_count, 0) AS train_count, raw_mean AS train_mean, profile_stars - train_mean AS star_gap,
       coalesce(train_count > profile_count, false) AS count_exceeded
FROM (SELECT 'user' AS side, user_id AS entity_id, average_stars AS claimed, review_count FROM $last_users
      UNION ALL SELECT 'business', business_id, stars, review_count FROM $last_businesses)
LEFT JOIN $rating_statistics_job USING (side, entity_id)
