SELECT entry_id, e.profile_key, min(sent_at) AS acked_at, min(sent_at) IS NULL AS overdue
FROM outbox_entries e
LEFT JOIN receipts r
    ON r.ok
    AND r.profile_key = e.profile_key
    AND r.payload_hash = e.payload_hash
    AND sent_at BETWEEN staged_at AND staged_at + INTERVAL 1 HOUR
GROUP BY entry_id, e.profile_key
