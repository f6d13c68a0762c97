SELECT txn_id, card_no, txn_date, ssn, branch_code, txn_type, amount, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC, amount DESC NULLS LAST, txn_type DESC NULLS LAST, card_no DESC NULLS LAST, txn_date DESC NULLS LAST, ssn DESC NULLS LAST, branch_code DESC NULLS LAST) AS rn FROM transactions_arrival) WHERE rn = 1
