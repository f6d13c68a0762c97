acc AS (SELECT DISTINCT ssn, field, seq, clean0 AS v, submitted_at FROM checked WHERE reject_reason IS NULL ),
win AS (SELECT ssn, field, arg_max(v, seq) AS v FROM acc GROUP BY ssn, field),
piv AS (SELECT ssn,
  max(v) FILTER (WHERE field = 'first_name') AS v_first_name, count(*) FILTER (WHERE field = 'first_name') > 0 AS h_first_name,
  max(v) FILTER (WHERE field = 'middle_name') AS v_middle_name, count(*) FILTER (WHERE field = 'middle_name') > 0 AS h_middle_name,
  max(v) FILTER (WHERE field = 'last_name') AS v_last_name, count(*) FILTER (WHERE field = 'last_name') > 0 AS h_last_name,
  max(v) FILTER (WHERE field = 'credit_card_no') AS v_card_no, count(*) FILTER (WHERE field = 'credit_card_no') > 0 AS h_card_no,
  max(v) FILTER (WHERE field = 'full_street_address') AS v_street_address, count(*) FILTER (WHERE field = 'full_street_address') > 0 AS h_street_address,
  max(v) FILTER (WHERE field = 'cust_city') AS v_city, count(*) FILTER (WHERE field = 'cust_city') > 0 AS h_city,
  max(v) FILTER (WHERE field = 'cust_state') AS v_state, count(*) FILTER (WHERE field = 'cust_state') > 0 AS h_state,
  max(v) FILTER (WHERE field = 'cust_country') AS v_country, count(*) FILTER (WHERE field = 'cust_country') > 0 AS h_country,
  max(v) FILTER (WHERE field = 'cust_zip') AS v_zip, count(*) FILTER (WHERE field = 'cust_zip') > 0 AS h_zip,
  max(v) FILTER (WHERE field = 'cust_phone') AS v_phone, count(*) FILTER (WHERE field = 'cust_phone') > 0 AS h_phone,
  max(v) FILTER (WHERE field = 'cust_email') AS v_email, count(*) FILTER (WHERE field = 'cust_email') > 0 AS h_email
  FROM win GROUP BY ssn),
ts AS (SELECT ssn, max(submitted_at) AS ts FROM acc GROUP BY ssn)
SELECT c.ssn, CASE WHEN p.h_first_name THEN p.v_first_name ELSE c.first_name END AS first_name, CASE WHEN p.h_middle_name THEN p.v_middle_name ELSE c.middle_name END AS middle_name, CASE WHEN p.h_last_name THEN p.v_last_name ELSE c.last_name END AS last_name, CASE WHEN p.h_card_no THEN p.v_card_no ELSE c.card_no END AS card_no, CASE WHEN p.h_street_address THEN p.v_street_address ELSE c.street_address END AS street_address, CASE WHEN p.h_city THEN p.v_city ELSE c.city END AS city, CASE WHEN p.h_state THEN p.v_state ELSE c.state END AS state, CASE WHEN p.h_country THEN p.v_country ELSE c.country END AS country, CASE WHEN p.h_zip THEN CAST(p.v_zip AS INTEGER) ELSE c.zip END AS zip, CASE WHEN p.h_phone THEN p.v_phone ELSE c.phone END AS phone, CASE WHEN p.h_email THEN p.v_email ELSE c.email END AS email, coalesce(ts.ts, c.last_updated) AS last_updated
FROM customers c LEFT JOIN piv p ON p.ssn = c.ssn LEFT JOIN ts ON ts.ssn = c.ssn
