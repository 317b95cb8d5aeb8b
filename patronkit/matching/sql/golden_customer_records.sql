WITH RECURSIVE people AS (
    SELECT
        profile_key,
        row_number() OVER (ORDER BY profile_key LIKE 'uid%' DESC, seq DESC) AS place,
        CASE WHEN count(*) OVER (PARTITION BY email_value) <= 10 THEN email_value END AS email,
        CASE WHEN count(*) OVER (PARTITION BY phone_value) <= 10 THEN phone_value END AS phone
    FROM profiles
),
steps AS (
    SELECT a.profile_key AS here, b.profile_key AS there FROM people a JOIN people b USING (email)
    UNION
    SELECT a.profile_key, b.profile_key FROM people a JOIN people b USING (phone)
),
reach AS (
    SELECT profile_key AS node, profile_key AS member FROM people
    UNION
    SELECT node, there FROM reach JOIN steps ON here = member
)
SELECT
    node AS profile_key,
    arg_min(member, place) AS survivor_key,
    count(*) AS group_size,
    arg_min(email, place) FILTER (email IS NOT NULL) AS best_email,
    arg_min(phone, place) FILTER (phone IS NOT NULL) AS best_phone
FROM reach
JOIN people ON people.profile_key = member
GROUP BY node
