months AS (SELECT DISTINCT date_trunc('month', txn_date) AS m FROM transactions_arrival WHERE txn_date IS NOT NULL),
issues AS (SELECT CAST(m AS DATE) AS m, CAST(m + INTERVAL 1 MONTH + INTERVAL 4 DAY AS TIMESTAMP) AS issue FROM months),
issued AS (SELECT card_no, m, amount FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id, m ORDER BY ingested_at DESC, amount DESC NULLS LAST, txn_type DESC NULLS LAST, card_no DESC NULLS LAST, txn_date DESC NULLS LAST, ssn DESC NULLS LAST, branch_code DESC NULLS LAST) AS rn FROM transactions_arrival JOIN issues ON ingested_at < issue)
  WHERE rn = 1 AND date_trunc('month', txn_date) = m),
current AS (SELECT card_no, CAST(date_trunc('month', txn_date) AS DATE) AS m, amount FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC, amount DESC NULLS LAST, txn_type DESC NULLS LAST, card_no DESC NULLS LAST, txn_date DESC NULLS LAST, ssn DESC NULLS LAST, branch_code DESC NULLS LAST) AS rn FROM transactions_arrival) WHERE rn = 1 AND txn_date IS NOT NULL),
bills AS (SELECT card_no, m, coalesce(sum(was), 0) AS was, coalesce(sum(now), 0) AS now FROM (
    SELECT card_no, m, amount AS was, NULL AS now FROM issued UNION ALL SELECT card_no, m, NULL, amount FROM current)
  WHERE card_no IS NOT NULL GROUP BY 1, 2)
SELECT card_no, CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month, CAST(was AS DECIMAL(28,2)) AS issued_bill,
  CAST(now AS DECIMAL(28,2)) AS current_bill, CAST(now - was AS DECIMAL(28,2)) AS adjustment
FROM bills WHERE was <> now
