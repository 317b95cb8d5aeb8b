SELECT seq FROM customer_rows WHERE profile_key IS NULL
