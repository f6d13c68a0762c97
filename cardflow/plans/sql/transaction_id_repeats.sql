SELECT txn_id, CAST(sum(c) AS BIGINT) AS n, CAST(count(*) AS BIGINT) AS n_versions FROM (
  SELECT txn_id, card_no, txn_date, ssn, branch_code, txn_type, amount, count(*) AS c
  FROM transactions GROUP BY txn_id, card_no, txn_date, ssn, branch_code, txn_type, amount
) GROUP BY txn_id HAVING sum(c) > 1
