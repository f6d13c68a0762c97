SELECT c.ssn, c.first_name, c.middle_name, c.last_name, t.branch_code, t.card_no
FROM customers c JOIN transactions t ON c.ssn = t.ssn WHERE c.ssn = 900000007
