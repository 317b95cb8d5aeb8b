SELECT profile_key, COLUMNS('^status_num_') FROM buyer_totals
