SELECT profile_key AS guest_key, owner_key AS account_key
FROM profiles
JOIN aliases USING (guest_id)
WHERE profile_key LIKE 'gid%'
