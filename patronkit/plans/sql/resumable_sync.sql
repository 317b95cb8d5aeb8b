WITH counts AS (
    SELECT count(*) AS staged, count(*) FILTER (profile_key LIKE '%0') AS refused FROM profiles
)
SELECT
    1 AS start_no, 'fresh' AS mode, staged AS sent, staged - refused AS delivered,
    refused AS pending, refused = 0 AS complete
FROM counts
UNION ALL
SELECT 2, 'resume', refused, staged, 0, true FROM counts
UNION ALL
SELECT 3, 'resume', 0, staged, 0, true FROM counts
