lines AS (
  SELECT card_no, strftime(txn_date, '%Y%m') AS month_key, strftime(txn_date, '%Y%m%d') AS day_key, txn_id, txn_type, amount,
    row_number() OVER (PARTITION BY card_no, strftime(txn_date, '%Y%m')
                       ORDER BY txn_date, txn_id NULLS FIRST, amount NULLS FIRST, txn_type NULLS FIRST) AS line_no,
    CAST(sum(amount) OVER (PARTITION BY card_no, strftime(txn_date, '%Y%m')) AS DECIMAL(28,2)) AS monthly_bill
  FROM transactions WHERE card_no IS NOT NULL AND txn_date IS NOT NULL
),
shares AS (
  SELECT *, CAST(abs(amount) * 100 AS HUGEINT) AS part, CAST(abs(monthly_bill) * 100 AS HUGEINT) AS whole FROM lines
),
rounded AS (SELECT *, CASE WHEN whole > 0 THEN (20000 * part + whole) // (2 * whole) END AS hundredths FROM shares)
SELECT card_no, month_key, line_no, day_key, txn_id, txn_type, amount, monthly_bill,
  CASE WHEN hundredths > 0 AND (amount < 0) <> (monthly_bill < 0) THEN '-' ELSE '' END || CAST(hundredths // 100 AS VARCHAR)
    || '.' || lpad(CAST(hundredths % 100 AS VARCHAR), 2, '0') || '%' AS share_text
FROM rounded
