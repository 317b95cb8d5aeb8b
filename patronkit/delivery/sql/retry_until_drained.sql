SELECT
    profile_key,
    greatest(least(accepted_at, 6) - attempts, 0) AS sends,
    greatest(least(accepted_at, 6), attempts) AS last_attempt,
    CASE WHEN accepted_at <= 6 THEN 'delivered' ELSE 'dead_letter' END AS outcome
FROM (
    SELECT
        *,
        greatest(attempts + 1, coalesce(TRY_CAST(right(profile_key, 1) AS INTEGER), 0))
            AS accepted_at
    FROM entry_states
    WHERE NOT acknowledged
)
