SELECT c.ssn, c.first_name, c.middle_name, c.last_name, t.branch_code, t.card_no
FROM customers c JOIN example_name e ON c.first_name = e.f AND c.middle_name = e.m AND c.last_name = e.l
JOIN transactions t ON c.ssn = t.ssn
