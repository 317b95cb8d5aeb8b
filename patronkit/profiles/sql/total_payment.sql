SELECT profile_key, total_payment, bad_payments FROM buyer_totals
