SELECT seq, id, guest_id FROM shop_customers
