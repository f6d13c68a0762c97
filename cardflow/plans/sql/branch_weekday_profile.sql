SELECT branch_code, CAST(isodow(txn_date) AS INTEGER) AS weekday, dayname(txn_date) AS weekday_name,
  CAST(count(*) AS BIGINT) AS n, CAST(sum(amount) AS DECIMAL(28,2)) AS total
FROM transactions WHERE branch_code IS NOT NULL AND txn_date IS NOT NULL
GROUP BY branch_code, isodow(txn_date), dayname(txn_date)
