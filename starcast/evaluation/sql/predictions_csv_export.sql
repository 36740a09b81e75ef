-- What the published prediction files hold.
SELECT user_id, business_id, prediction FROM $scored_ratings
