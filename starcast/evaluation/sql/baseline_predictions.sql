-- Every test rating predicted from smoothed means.
SELECT line_no, user_id, business_id, stars, user_mean, business_mean, prediction FROM $scored_ratings
