SELECT
    count(*) AS staged,
    count(*) FILTER (acknowledged) AS delivered,
    count(*) FILTER (NOT acknowledged AND sends > 0) AS failed,
    count(*) FILTER (sends = 0) AS unsent,
    (SELECT count(*) FROM receipts ANTI JOIN outbox_entries USING (profile_key, payload_hash))
        AS stray_receipts,
    count(*) FILTER (NOT acknowledged) = 0 AS complete
FROM entry_states
