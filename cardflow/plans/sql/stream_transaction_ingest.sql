SELECT * FROM transactions_arrival
