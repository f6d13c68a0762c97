given AS (SELECT DISTINCT a.ssn, l.application_id, l.status FROM loans l JOIN loan_applicants a ON a.application_id = l.application_id),
parts AS (
  SELECT ssn, 1 AS record, 0 AS txn, NULL AS amount, NULL AS loan, NULL AS approved, NULL AS edit FROM customers
  UNION ALL SELECT ssn, 0, 1, amount, NULL, NULL, NULL FROM transactions
  UNION ALL SELECT ssn, 0, 0, NULL, application_id, CASE WHEN status = 'Y' THEN application_id END, NULL FROM given
  UNION ALL SELECT ssn, 0, 0, NULL, NULL, NULL, seq FROM account_edits
)
SELECT ssn, CAST(sum(record) AS BIGINT) AS n_records, CAST(sum(txn) AS BIGINT) AS n_transactions, CAST(sum(amount) AS DECIMAL(28,2)) AS total,
  count(DISTINCT loan) AS n_loans, count(DISTINCT approved) AS n_approved, count(DISTINCT edit) AS n_edits
FROM parts WHERE ssn IS NOT NULL GROUP BY ssn
