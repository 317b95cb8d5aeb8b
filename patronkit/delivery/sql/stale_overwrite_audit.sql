SELECT
    profile_key,
    e.payload_hash AS current_hash,
    first(r.payload_hash ORDER BY sent_at DESC, receipt_id DESC) AS held_hash,
    max(sent_at) AS held_since,
    bool_or(r.payload_hash = e.payload_hash) AS overwritten
FROM current_entries e
JOIN receipts r USING (profile_key)
WHERE ok
GROUP BY profile_key, e.payload_hash
HAVING held_hash <> current_hash
