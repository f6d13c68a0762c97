SELECT txn_id, ssn, branch_code, mc AS missing_customer, mb AS missing_branch FROM (
  SELECT txn_id, ssn, branch_code,
    ssn IS NULL OR NOT EXISTS (SELECT 1 FROM customers c WHERE c.ssn = t.ssn) AS mc,
    branch_code IS NULL OR NOT EXISTS (SELECT 1 FROM branches b WHERE b.branch_code = t.branch_code) AS mb
  FROM transactions t) WHERE mc OR mb
