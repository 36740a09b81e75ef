-- Predictions matched to test ratings by pair.
SELECT p.line_no AS prediction_line_no, a.line_no AS actual_line_no, user_id, business_id, prediction, a.stars,
       prediction - a.stars AS signed_error
FROM $scored_ratings p JOIN ratings_test a USING (user_id, business_id)
