SELECT ssn, CAST(count(*) AS BIGINT) AS n, CAST(sum(amount) AS DECIMAL(28,2)) AS total,
  min(txn_date) AS first_date, max(txn_date) AS last_date,
  CAST(count(DISTINCT branch_code) AS BIGINT) AS n_branches, CAST(count(DISTINCT txn_type) AS BIGINT) AS n_types
FROM transactions WHERE ssn IS NOT NULL GROUP BY ssn
