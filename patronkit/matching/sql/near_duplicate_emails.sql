-- DuckDB's levenshtein counts bytes, so characters are taken out one at a time instead.
WITH addresses AS (
    SELECT email_value AS address, count(*) AS holders
    FROM profiles
    WHERE email_value IS NOT NULL
    GROUP BY email_value
),
shortened AS (
    SELECT address, place, left(address, place - 1) || substr(address, place + 1) AS rest
    FROM (SELECT address, unnest(generate_series(1, length(address))) AS place FROM addresses)
),
pairs AS (
    SELECT a.address AS email_a, b.address AS email_b
    FROM shortened a JOIN shortened b USING (place, rest)
    WHERE a.address < b.address
    UNION
    SELECT least(address, rest), greatest(address, rest)
    FROM shortened
    WHERE rest IN (SELECT address FROM addresses)
)
SELECT email_a, email_b, a.holders AS profiles_a, b.holders AS profiles_b
FROM pairs
JOIN addresses a ON a.address = email_a
JOIN addresses b ON b.address = email_b
