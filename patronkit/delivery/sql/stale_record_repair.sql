WITH held AS (
    SELECT profile_key, first(payload_hash ORDER BY sent_at DESC, receipt_id DESC) AS held_hash
    FROM receipts
    WHERE ok
    GROUP BY profile_key
)
SELECT
    profile_key,
    payload_hash,
    attempts + 1 AS attempt,
    CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS ok
FROM entry_states
JOIN held USING (profile_key)
WHERE acknowledged AND held_hash <> payload_hash
