SELECT ssn, first_name, middle_name, last_name, card_no, street_address, city, state, country, zip, phone, email, last_updated
FROM (SELECT *, row_number() OVER (PARTITION BY ssn ORDER BY last_updated DESC NULLS LAST, street_address DESC NULLS LAST,
        card_no DESC NULLS LAST, phone DESC NULLS LAST, email DESC NULLS LAST, zip DESC NULLS LAST, first_name DESC NULLS LAST,
        middle_name DESC NULLS LAST, last_name DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, country DESC NULLS LAST) AS rn
      FROM customers) WHERE rn = 1
