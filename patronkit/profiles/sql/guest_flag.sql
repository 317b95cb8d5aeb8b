SELECT seq, is_from_guest FROM customer_rows
