SELECT
    user_id, name, email, phone, guest_id, purchase_times,
    CASE WHEN user_id LIKE '%0' THEN 2 ELSE 1 END AS attempts
FROM feed_lines
WHERE user_id IS NOT NULL
QUALIFY line_id = max(line_id) OVER (PARTITION BY user_id)
