acc AS (SELECT DISTINCT ssn, field, seq, clean0 AS v, submitted_at FROM checked WHERE reject_reason IS NULL),
inst AS (SELECT DISTINCT ssn, submitted_at AS s FROM acc),
vals AS (SELECT i.ssn, i.s, a.field, arg_max(a.v, a.seq) AS v FROM inst i JOIN acc a ON a.ssn = i.ssn AND a.submitted_at <= i.s
         GROUP BY i.ssn, i.s, a.field),
piv AS (SELECT ssn, s,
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
  FROM vals GROUP BY ssn, s),
ver AS (SELECT ssn, s, lead(s) OVER (PARTITION BY ssn ORDER BY s) AS nxt FROM inst),
firsts AS (SELECT ssn, min(s) AS s FROM inst GROUP BY ssn)
SELECT c.ssn, c.first_name, c.middle_name, c.last_name, c.card_no, c.street_address, c.city, c.state, c.country, c.zip,
  c.phone, c.email, c.last_updated, CAST(NULL AS TIMESTAMP) AS valid_from, f.s AS valid_to, f.s IS NULL AS is_current
FROM customers c LEFT JOIN firsts f ON f.ssn = c.ssn
UNION ALL
SELECT c.ssn, CASE WHEN p.h_first_name THEN p.v_first_name ELSE c.first_name END, CASE WHEN p.h_middle_name THEN p.v_middle_name ELSE c.middle_name END, CASE WHEN p.h_last_name THEN p.v_last_name ELSE c.last_name END, CASE WHEN p.h_card_no THEN p.v_card_no ELSE c.card_no END, CASE WHEN p.h_street_address THEN p.v_street_address ELSE c.street_address END, CASE WHEN p.h_city THEN p.v_city ELSE c.city END, CASE WHEN p.h_state THEN p.v_state ELSE c.state END, CASE WHEN p.h_country THEN p.v_country ELSE c.country END, CASE WHEN p.h_zip THEN CAST(p.v_zip AS INTEGER) ELSE c.zip END, CASE WHEN p.h_phone THEN p.v_phone ELSE c.phone END, CASE WHEN p.h_email THEN p.v_email ELSE c.email END, v.s, v.s, v.nxt, v.nxt IS NULL
FROM customers c JOIN ver v ON v.ssn = c.ssn JOIN piv p ON p.ssn = v.ssn AND p.s = v.s
