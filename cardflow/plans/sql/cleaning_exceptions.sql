SELECT 'customers' AS table_name, CAST(r.ssn AS BIGINT) AS record_key, 'phone' AS column_name, r.cust_phone AS raw_value
FROM cardholder_records r LEFT JOIN area_by_state a ON r.cust_state = a.state_code
WHERE r.ssn IS NOT NULL AND r.cust_phone IS NOT NULL
  AND NOT (regexp_full_match(r.cust_phone, '[0-9]{7}') AND a.area_code IS NOT NULL)
UNION ALL
SELECT 'customers', CAST(ssn AS BIGINT), 'zip', cust_zip FROM cardholder_records
WHERE ssn IS NOT NULL AND cust_zip IS NOT NULL
  AND (NOT regexp_full_match(cust_zip, '[0-9]+') OR try_cast(cust_zip AS INTEGER) IS NULL)
UNION ALL
SELECT 'customers', CAST(ssn AS BIGINT), 'last_updated', last_updated FROM cardholder_records
WHERE ssn IS NOT NULL AND last_updated IS NOT NULL
  AND NOT (regexp_full_match(last_updated, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})')
           AND try_cast(last_updated AS TIMESTAMPTZ) IS NOT NULL)
UNION ALL
SELECT 'branches', CAST(branch_code AS BIGINT), 'phone', branch_phone FROM branch_records
WHERE branch_code IS NOT NULL AND branch_phone IS NOT NULL AND NOT regexp_full_match(branch_phone, '[0-9]{10}')
UNION ALL
SELECT 'branches', CAST(branch_code AS BIGINT), 'zip', branch_zip FROM branch_records
WHERE branch_code IS NOT NULL AND branch_zip IS NOT NULL
  AND (NOT regexp_full_match(branch_zip, '[0-9]+') OR try_cast(branch_zip AS INTEGER) IS NULL)
UNION ALL
SELECT 'branches', CAST(branch_code AS BIGINT), 'last_updated', last_updated FROM branch_records
WHERE branch_code IS NOT NULL AND last_updated IS NOT NULL
  AND NOT (regexp_full_match(last_updated, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})')
           AND try_cast(last_updated AS TIMESTAMPTZ) IS NOT NULL)
UNION ALL
SELECT 'transactions', tid, 'txn_date',
  coalesce(CAST(y AS VARCHAR), '') || '-' || coalesce(CAST(m AS VARCHAR), '') || '-' || coalesce(CAST(d AS VARCHAR), '')
FROM raw_tx
WHERE tid IS NOT NULL AND (y IS NOT NULL OR m IS NOT NULL OR d IS NOT NULL)
  AND (y IS NULL OR y NOT BETWEEN 1 AND 9999 OR try_cast(printf('%04d-%02d-%02d', y, m, d) AS DATE) IS NULL)
