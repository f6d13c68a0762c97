SELECT txn_id, any_value(fa) AS first_amount, any_value(la) AS latest_amount,
  min(ingested_at) AS first_ingested_at, max(ingested_at) AS latest_ingested_at, CAST(count(*) AS BIGINT) AS n
FROM (SELECT txn_id, ingested_at, amount,
        first_value(amount) OVER (PARTITION BY txn_id ORDER BY ingested_at, amount NULLS FIRST) AS fa,
        first_value(amount) OVER (PARTITION BY txn_id ORDER BY ingested_at DESC, amount DESC NULLS LAST, txn_type DESC NULLS LAST, card_no DESC NULLS LAST, txn_date DESC NULLS LAST, ssn DESC NULLS LAST, branch_code DESC NULLS LAST) AS la
      FROM transactions_arrival)
GROUP BY txn_id
HAVING count(DISTINCT amount) + max(CASE WHEN amount IS NULL THEN 1 ELSE 0 END) >= 2
