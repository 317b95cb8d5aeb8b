SELECT
    profile_key,
    coalesce(f.name, c.name) AS name,
    coalesce(f.email, c.email) AS email,
    coalesce(f.phone, c.phone) AS phone,
    coalesce(num_lines, 0) AS num_lines
FROM crm_users c
FULL JOIN (
    SELECT
        'uid' || user_id AS profile_key,
        arg_max(name, line_id) FILTER (name IS NOT NULL) AS name,
        arg_max(email, line_id) FILTER (email IS NOT NULL) AS email,
        arg_max(phone, line_id) FILTER (phone IS NOT NULL) AS phone,
        count(*) AS num_lines
    FROM feed_lines
    WHERE user_id IS NOT NULL
    GROUP BY user_id
) f USING (profile_key)
