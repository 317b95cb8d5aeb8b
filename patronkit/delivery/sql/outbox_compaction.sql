SELECT profile_key, entry_id, receipt_id, attempt, ok
FROM current_entries
LEFT JOIN receipts USING (profile_key, payload_hash)
QUALIFY row_number() OVER (
    PARTITION BY profile_key
    ORDER BY CASE WHEN ok THEN receipt_id END NULLS LAST, attempt DESC, receipt_id DESC
) = 1
