SELECT k.ssn, (SELECT max(txn_date) FROM transactions t WHERE t.ssn = k.ssn AND t.txn_date <= DATE '2022-12-31') AS last_txn_date
FROM known_ssn k
WHERE NOT EXISTS (SELECT 1 FROM transactions t WHERE t.ssn = k.ssn AND t.txn_date BETWEEN DATE '2022-10-03' AND DATE '2022-12-31')
