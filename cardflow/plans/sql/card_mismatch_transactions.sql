SELECT t.txn_id, t.ssn, t.card_no AS txn_card_no,
  (SELECT min(c2.card_no) FROM customers c2 WHERE c2.ssn = t.ssn) AS card_on_file
FROM transactions t
WHERE EXISTS (SELECT 1 FROM customers c WHERE c.ssn = t.ssn)
  AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.ssn = t.ssn AND c.card_no = t.card_no)
