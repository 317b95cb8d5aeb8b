SELECT seq, user_id, guest_id::VARCHAR AS guest_id FROM customer_rows
