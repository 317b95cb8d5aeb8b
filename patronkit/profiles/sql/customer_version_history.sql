SELECT
    profile_key, (row_number() OVER in_order)::INTEGER AS version_no,
    first_name, last_name, email, mobile,
    seq AS from_seq, lead(seq) OVER in_order AS to_seq, to_seq IS NULL AS is_current
FROM (
    SELECT *
    FROM customer_rows
    WHERE profile_key IS NOT NULL
    QUALIFY [first_name, last_name, email, mobile] IS DISTINCT FROM
        lag([first_name, last_name, email, mobile]) OVER (PARTITION BY profile_key ORDER BY seq)
)
WINDOW in_order AS (PARTITION BY profile_key ORDER BY seq)
