SELECT seq, profile_key FROM customer_rows WHERE profile_key IS NOT NULL
