-- Cleaned tables, stated independently of the Spark code, over the raw tables.
area_by_state AS (
  SELECT region AS state_code, max(area_code) AS area_code FROM area_codes GROUP BY region
),
customers AS (
  SELECT CAST(r.ssn AS BIGINT) AS ssn,
    array_to_string(list_transform(string_split(r.first_name, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS first_name,
    lower(r.middle_name) AS middle_name,
    array_to_string(list_transform(string_split(r.last_name, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS last_name,
    r.credit_card_no AS card_no,
    concat_ws(',', r.apt_no, r.street_name) AS street_address,
    r.cust_city AS city, r.cust_state AS state, r.cust_country AS country,
    CASE WHEN regexp_full_match(r.cust_zip, '[0-9]+') THEN try_cast(r.cust_zip AS INTEGER) END AS zip,
    CASE WHEN regexp_full_match(r.cust_phone, '[0-9]{7}') AND a.area_code IS NOT NULL
         THEN '(' || CAST(a.area_code AS VARCHAR) || ')' || substr(r.cust_phone, 1, 3) || '-' || substr(r.cust_phone, 4, 4) END AS phone,
    r.cust_email AS email,
    CASE WHEN regexp_full_match(r.last_updated, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})')
         THEN timezone('UTC', try_cast(r.last_updated AS TIMESTAMPTZ)) END AS last_updated
  FROM cardholder_records r LEFT JOIN area_by_state a ON r.cust_state = a.state_code
  WHERE r.ssn IS NOT NULL
),
branches AS (
  SELECT CAST(branch_code AS BIGINT) AS branch_code, branch_name AS name, branch_street AS street,
    branch_city AS city, branch_state AS state,
    CASE WHEN branch_zip IS NULL THEN 99999
         WHEN regexp_full_match(branch_zip, '[0-9]+') THEN try_cast(branch_zip AS INTEGER) END AS zip,
    CASE WHEN regexp_full_match(branch_phone, '[0-9]{10}')
         THEN '(' || substr(branch_phone, 1, 3) || ')' || substr(branch_phone, 4, 3) || '-' || substr(branch_phone, 7, 4) END AS phone,
    CASE WHEN regexp_full_match(last_updated, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})')
         THEN timezone('UTC', try_cast(last_updated AS TIMESTAMPTZ)) END AS last_updated
  FROM branch_records WHERE branch_code IS NOT NULL
),
raw_tx AS (
  SELECT try_cast(transaction_id AS BIGINT) AS tid, try_cast(year AS BIGINT) AS y, try_cast(month AS BIGINT) AS m,
    try_cast(day AS BIGINT) AS d, credit_card_no, try_cast(cust_ssn AS BIGINT) AS cust_ssn,
    try_cast(branch_code AS BIGINT) AS branch_code, transaction_type, transaction_value, ingested_at
  FROM card_transactions
),
transactions_arrival AS (
  SELECT CAST(credit_card_no AS VARCHAR) AS card_no,
    CASE WHEN y BETWEEN 1 AND 9999 THEN try_cast(printf('%04d-%02d-%02d', y, m, d) AS DATE) END AS txn_date,
    cust_ssn AS ssn, branch_code, CAST(transaction_type AS VARCHAR) AS txn_type,
    CAST(transaction_value AS DECIMAL(18,2)) AS amount, tid AS txn_id,
    timezone('UTC', ingested_at) AS ingested_at
  FROM raw_tx WHERE tid IS NOT NULL
),
transactions AS (
  SELECT card_no, txn_date, ssn, branch_code, txn_type, amount, txn_id FROM transactions_arrival
),
loans AS (
  SELECT application_id, gender, married,
    try_cast(regexp_replace(CAST(dependents AS VARCHAR), '^([0-9]+)\+', '\1') AS INTEGER) AS dependents,
    education, self_employed, CAST(credit_history AS INTEGER) AS credit_history, property_area, income,
    application_status AS status
  FROM loan_applications
),
known_ssn AS (SELECT DISTINCT ssn FROM customers),
checked AS (
  SELECT e.seq, e.ssn, e.field, e.new_value, timezone('UTC', e.submitted_at) AS submitted_at,
    CASE WHEN k.ssn IS NULL THEN 'unknown_ssn'
         WHEN e.field IS NULL OR e.field NOT IN ('first_name', 'middle_name', 'last_name', 'credit_card_no',
              'full_street_address', 'cust_city', 'cust_state', 'cust_country', 'cust_zip', 'cust_phone', 'cust_email')
           THEN 'field_not_editable'
         WHEN e.new_value IS NULL THEN 'missing_value'
         WHEN e.field = 'credit_card_no' AND NOT regexp_full_match(e.new_value, '[0-9]{16}') THEN 'invalid_card'
         WHEN e.field = 'cust_zip' AND NOT regexp_full_match(e.new_value, '[0-9]{1,5}') THEN 'invalid_zip'
         WHEN e.field = 'cust_phone' AND NOT regexp_full_match(e.new_value, '\([0-9]{3}\)[0-9]{3}-[0-9]{4}') THEN 'invalid_phone'
         WHEN e.field = 'cust_email' AND NOT regexp_matches(e.new_value, '[A-Za-z0-9]@[A-Za-z0-9-]+\.[A-Za-z]{2}') THEN 'invalid_email'
    END AS reject_reason,
    CASE WHEN e.field IN ('first_name', 'last_name')
           THEN array_to_string(list_transform(string_split(regexp_replace(e.new_value, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), ' '),
                                               lambda w: upper(w[1]) || lower(w[2:])), ' ')
         WHEN e.field = 'middle_name' THEN lower(regexp_replace(e.new_value, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'))
         WHEN e.field = 'cust_zip' THEN CAST(try_cast(e.new_value AS INTEGER) AS VARCHAR)
         ELSE e.new_value END AS clean0
  FROM account_edits e LEFT JOIN known_ssn k ON e.ssn = k.ssn
),
example AS (
  SELECT min(zip) AS zip, min(card_no) AS card FROM customers WHERE ssn = 900000007
),
example_name AS (
  SELECT first_name AS f, middle_name AS m, last_name AS l FROM customers
  WHERE ssn = 900000007 AND first_name IS NOT NULL AND middle_name IS NOT NULL AND last_name IS NOT NULL
  ORDER BY 1, 2, 3 LIMIT 1
)
