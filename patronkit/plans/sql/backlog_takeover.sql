WITH keys AS (
    SELECT
        e.profile_key IS NOT NULL AS was_staged,
        coalesce(NOT acknowledged, false) AS was_pending,
        CASE WHEN json_valid(payload) THEN json_type(payload) <> 'OBJECT' ELSE true END AS broken,
        was_pending AND broken AS stuck,
        f.user_id IS NOT NULL AS fed
    FROM entry_states e
    FULL JOIN (SELECT DISTINCT user_id FROM feed_lines WHERE user_id IS NOT NULL) f
        ON e.profile_key = 'uid' || f.user_id
), reports AS (
    SELECT
        unnest([1, 2, 3, 4]) AS command_no,
        unnest(['status', 'resume', 'feed', 'status']) AS command,
        unnest([0, n_pending - n_stuck, n_fed, 0]) AS sent,
        unnest([n_staged, n_staged, n_keys, n_keys]) AS staged,
        unnest([n_pending, n_stuck, n_left, n_left]) AS pending
    FROM (
        SELECT
            count(*) AS n_keys,
            count(*) FILTER (was_staged) AS n_staged,
            count(*) FILTER (was_pending) AS n_pending,
            count(*) FILTER (stuck) AS n_stuck,
            count(*) FILTER (fed) AS n_fed,
            count(*) FILTER (stuck AND NOT fed) AS n_left
        FROM keys
    )
)
SELECT
    command_no, command, sent, staged, staged - pending AS delivered, pending,
    pending = 0 AS complete
FROM reports
