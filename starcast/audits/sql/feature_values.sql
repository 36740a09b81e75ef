-- One row per rating and feature other than the cluster number.
SELECT dataset, line_no, feature_name, value
FROM (UNPIVOT $pair_quantities ON COLUMNS(* EXCLUDE (dataset, line_no, user_id, business_id, stars))
      INTO NAME feature_name VALUE value)
