SELECT profile_key, entry_id, payload_hash, staged_at, sends, last_error
FROM entry_states
WHERE NOT acknowledged
