SELECT 'customers' AS table_name, 'first_name' AS column_name, CAST(greatest(coalesce(max(length(first_name)), 0), 1) AS INTEGER) AS width FROM customers
UNION ALL SELECT 'customers' AS table_name, 'middle_name' AS column_name, CAST(greatest(coalesce(max(length(middle_name)), 0), 1) AS INTEGER) AS width FROM customers
UNION ALL SELECT 'customers' AS table_name, 'last_name' AS column_name, CAST(greatest(coalesce(max(length(last_name)), 0), 1) AS INTEGER) AS width FROM customers
UNION ALL SELECT 'customers' AS table_name, 'card_no' AS column_name, CAST(greatest(coalesce(max(length(card_no)), 0), 1) AS INTEGER) AS width FROM customers
UNION ALL SELECT 'customers' AS table_name, 'street_address' AS column_name, CAST(greatest(coalesce(max(length(street_address)), 0), 1) AS INTEGER) AS width FROM customers
UNION ALL SELECT 'customers' AS table_name, 'city' AS column_name, CAST(greatest(coalesce(max(length(city)), 0), 1) AS INTEGER) AS width FROM customers
UNION ALL SELECT 'customers' AS table_name, 'state' AS column_name, CAST(greatest(coalesce(max(length(state)), 0), 1) AS INTEGER) AS width FROM customers
UNION ALL SELECT 'customers' AS table_name, 'country' AS column_name, CAST(greatest(coalesce(max(length(country)), 0), 1) AS INTEGER) AS width FROM customers
UNION ALL SELECT 'customers' AS table_name, 'phone' AS column_name, CAST(greatest(coalesce(max(length(phone)), 0), 1) AS INTEGER) AS width FROM customers
UNION ALL SELECT 'customers' AS table_name, 'email' AS column_name, CAST(greatest(coalesce(max(length(email)), 0), 1) AS INTEGER) AS width FROM customers
UNION ALL SELECT 'branches' AS table_name, 'name' AS column_name, CAST(greatest(coalesce(max(length(name)), 0), 1) AS INTEGER) AS width FROM branches
UNION ALL SELECT 'branches' AS table_name, 'street' AS column_name, CAST(greatest(coalesce(max(length(street)), 0), 1) AS INTEGER) AS width FROM branches
UNION ALL SELECT 'branches' AS table_name, 'city' AS column_name, CAST(greatest(coalesce(max(length(city)), 0), 1) AS INTEGER) AS width FROM branches
UNION ALL SELECT 'branches' AS table_name, 'state' AS column_name, CAST(greatest(coalesce(max(length(state)), 0), 1) AS INTEGER) AS width FROM branches
UNION ALL SELECT 'branches' AS table_name, 'phone' AS column_name, CAST(greatest(coalesce(max(length(phone)), 0), 1) AS INTEGER) AS width FROM branches
UNION ALL SELECT 'transactions' AS table_name, 'card_no' AS column_name, CAST(greatest(coalesce(max(length(card_no)), 0), 1) AS INTEGER) AS width FROM transactions
UNION ALL SELECT 'transactions' AS table_name, 'txn_type' AS column_name, CAST(greatest(coalesce(max(length(txn_type)), 0), 1) AS INTEGER) AS width FROM transactions
UNION ALL SELECT 'loans' AS table_name, 'application_id' AS column_name, CAST(greatest(coalesce(max(length(application_id)), 0), 1) AS INTEGER) AS width FROM loans
UNION ALL SELECT 'loans' AS table_name, 'gender' AS column_name, CAST(greatest(coalesce(max(length(gender)), 0), 1) AS INTEGER) AS width FROM loans
UNION ALL SELECT 'loans' AS table_name, 'married' AS column_name, CAST(greatest(coalesce(max(length(married)), 0), 1) AS INTEGER) AS width FROM loans
UNION ALL SELECT 'loans' AS table_name, 'education' AS column_name, CAST(greatest(coalesce(max(length(education)), 0), 1) AS INTEGER) AS width FROM loans
UNION ALL SELECT 'loans' AS table_name, 'self_employed' AS column_name, CAST(greatest(coalesce(max(length(self_employed)), 0), 1) AS INTEGER) AS width FROM loans
UNION ALL SELECT 'loans' AS table_name, 'property_area' AS column_name, CAST(greatest(coalesce(max(length(property_area)), 0), 1) AS INTEGER) AS width FROM loans
UNION ALL SELECT 'loans' AS table_name, 'income' AS column_name, CAST(greatest(coalesce(max(length(income)), 0), 1) AS INTEGER) AS width FROM loans
UNION ALL SELECT 'loans' AS table_name, 'status' AS column_name, CAST(greatest(coalesce(max(length(status)), 0), 1) AS INTEGER) AS width FROM loans
