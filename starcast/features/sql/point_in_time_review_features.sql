-- The averages of each review's business and user over strictly earlier reviews.
SELECT review_id, user_id, business_id, count(*) OVER of_business AS business_prior_count,
       avg(stars) OVER of_business AS business_prior_stars,
       avg(coalesce(useful, 0)) OVER of_business AS business_prior_useful,
       count(*) OVER of_user AS user_prior_count, avg(stars) OVER of_user AS user_prior_stars
FROM (SELECT DISTINCT * REPLACE (if(isnan(stars), NULL, stars) AS stars) FROM reviews WHERE posted_at IS NOT NULL)
WINDOW of_business AS (PARTITION BY business_id ORDER BY posted_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP),
       of_user AS (PARTITION BY user_id ORDER BY posted_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
