SELECT ssn,
  coalesce(regexp_full_match(phone, '\([0-9]{3}\)[0-9]{3}-[0-9]{4}'), false) AS phone_ok,
  coalesce(regexp_matches(email, '[A-Za-z0-9]@[A-Za-z0-9-]+\.[A-Za-z]{2}'), false) AS email_ok,
  coalesce(zip BETWEEN 1 AND 99999, false) AS zip_ok,
  coalesce(regexp_full_match(card_no, '[0-9]{16}'), false) AS card_ok
FROM customers
