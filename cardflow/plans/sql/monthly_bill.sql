SELECT card_no, CAST(round(sum(amount), 2) AS DECIMAL(28,2)) AS monthly_bill FROM transactions
WHERE card_no = (SELECT card FROM example) AND year(txn_date) = 2022 AND month(txn_date) = 11 GROUP BY card_no
