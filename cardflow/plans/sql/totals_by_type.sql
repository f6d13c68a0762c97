SELECT txn_type, CAST(count(*) AS BIGINT) AS n, CAST(sum(amount) AS DECIMAL(28,2)) AS total,
  format('{:,.2f}', CAST(sum(amount) AS DOUBLE)) AS total_text
FROM transactions WHERE contains(txn_type, 'Gas') GROUP BY txn_type
