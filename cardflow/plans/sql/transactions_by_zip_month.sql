SELECT t.txn_date, c.zip, t.txn_type, t.txn_id, t.amount
FROM transactions t JOIN customers c ON t.ssn = c.ssn
WHERE c.zip = (SELECT zip FROM example) AND year(t.txn_date) = 2022 AND month(t.txn_date) = 11
ORDER BY t.txn_date DESC, t.txn_id
