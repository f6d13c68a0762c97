SELECT CAST(rank AS INTEGER) AS rank, strftime(make_date(2000, CAST(m AS INTEGER), 1), '%B') AS month_name,
  CAST(round(total, 2) AS DECIMAL(28,2)) AS total
FROM (SELECT row_number() OVER (ORDER BY total DESC NULLS LAST, m) AS rank, m, total
      FROM (SELECT month(txn_date) AS m, sum(amount) AS total FROM transactions WHERE txn_date IS NOT NULL GROUP BY 1))
WHERE rank <= 3 ORDER BY rank
