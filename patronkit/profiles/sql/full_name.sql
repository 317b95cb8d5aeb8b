SELECT seq, name FROM customer_rows
