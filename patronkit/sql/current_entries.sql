-- The newest outbox entry of each key.
SELECT * FROM outbox_entries QUALIFY entry_id = max(entry_id) OVER (PARTITION BY profile_key)
