SELECT seq, phone FROM customer_rows
