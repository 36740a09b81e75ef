-- Each user's ten best candidates.
SELECT * FROM $ranked_candidates WHERE rank_no <= 10
