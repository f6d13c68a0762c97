SELECT seq, ssn, field, new_value, CASE WHEN reject_reason IS NULL THEN clean0 END AS clean_value, reject_reason FROM checked
