SELECT profile_key, num_orders, total_payment, COLUMNS('^status_num_') FROM buyer_totals
