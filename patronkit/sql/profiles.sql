-- The customer row that counts for each key.
SELECT *
FROM customer_rows
WHERE profile_key IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY profile_key)
