SELECT t.txn_date, c.ssn, c.first_name, c.middle_name, c.last_name, t.txn_type, t.amount, t.txn_id
FROM transactions t JOIN customers c ON t.ssn = c.ssn
JOIN example_name e ON c.first_name = e.f AND c.middle_name = e.m AND c.last_name = e.l
WHERE t.txn_date BETWEEN DATE '2022-11-01' AND DATE '2022-12-31'
ORDER BY t.txn_date DESC, t.txn_id
