-- The twelve features of every user who has a profile or a tip.
SELECT user_id, coalesce(COLUMNS(* EXCLUDE (user_id)), 0)
FROM (SELECT * FROM $user_profile FULL JOIN $user_tip_stats USING (user_id))
