held AS (
  SELECT DISTINCT ssn, unnest([
    CASE WHEN regexp_full_match(card_no, '[0-9]{16}') THEN 'card ' || card_no END,
    CASE WHEN regexp_full_match(phone, '\([0-9]{3}\)[0-9]{3}-[0-9]{4}') THEN 'phone ' || phone END,
    CASE WHEN regexp_matches(email, '[A-Za-z0-9]@[A-Za-z0-9-]+\.[A-Za-z]{2}') THEN 'email ' || email END]) AS value
  FROM customers
),
links AS (SELECT DISTINCT a.ssn AS a, b.ssn AS b FROM held a JOIN held b ON a.value = b.value)
SELECT ssn, group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (
  WITH RECURSIVE reached AS (
    SELECT a AS ssn, b AS other FROM links UNION SELECT r.ssn, l.b FROM reached r JOIN links l ON l.a = r.other
  )
  SELECT ssn, min(other) AS group_id FROM reached GROUP BY ssn HAVING count(*) > 1
)
