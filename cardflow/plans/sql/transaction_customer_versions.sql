latest AS (
SELECT ssn, first_name, middle_name, last_name, card_no, street_address, city, state, country, zip, phone, email, last_updated
FROM (SELECT *, row_number() OVER (PARTITION BY ssn ORDER BY last_updated DESC NULLS LAST, street_address DESC NULLS LAST,
        card_no DESC NULLS LAST, phone DESC NULLS LAST, email DESC NULLS LAST, zip DESC NULLS LAST, first_name DESC NULLS LAST,
        middle_name DESC NULLS LAST, last_name DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, country DESC NULLS LAST) AS rn
      FROM customers) WHERE rn = 1
),
acc AS (SELECT DISTINCT ssn, field, seq, clean0 AS v, submitted_at FROM checked WHERE reject_reason IS NULL),
asked AS (SELECT DISTINCT ssn, txn_date FROM transactions WHERE txn_date IS NOT NULL AND ssn IS NOT NULL),
at_day AS (
  SELECT k.ssn, k.txn_date, max(a.submitted_at) AS valid_from,
    arg_max(a.v, a.seq) FILTER (WHERE a.field = 'credit_card_no') AS card,
    arg_max(a.v, a.seq) FILTER (WHERE a.field = 'full_street_address') AS street,
    arg_max(a.v, a.seq) FILTER (WHERE a.field = 'cust_city') AS city,
    arg_max(a.v, a.seq) FILTER (WHERE a.field = 'cust_state') AS state,
    arg_max(a.v, a.seq) FILTER (WHERE a.field = 'cust_zip') AS zip
  FROM asked k JOIN acc a ON a.ssn = k.ssn AND a.submitted_at < CAST(k.txn_date + INTERVAL 1 DAY AS TIMESTAMP) GROUP BY 1, 2
)
SELECT t.txn_id, t.txn_date, t.ssn, t.card_no, t.txn_type, t.amount, coalesce(d.card, c.card_no) AS card_on_file,
  coalesce(d.street, c.street_address) AS street_address, coalesce(d.city, c.city) AS city, coalesce(d.state, c.state) AS state,
  coalesce(CAST(d.zip AS INTEGER), c.zip) AS zip, d.valid_from
FROM transactions t JOIN latest c ON c.ssn = t.ssn LEFT JOIN at_day d ON d.ssn = t.ssn AND d.txn_date = t.txn_date
WHERE t.txn_date IS NOT NULL
