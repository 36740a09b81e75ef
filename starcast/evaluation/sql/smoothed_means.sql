-- The training count and smoothed mean of each user and business, with the id in a column of its own name.
SELECT if(side = 'user', entity_id, NULL) AS user_id, if(side = 'business', entity_id, NULL) AS business_id,
       rating_count, smoothed_mean
FROM $rating_statistics_job
