SELECT
    profile_key,
    entry_id,
    attempts + 1 AS attempt,
    doc IS NOT NULL AS ok,
    CASE WHEN json_type(doc, '$.name') = 'VARCHAR' THEN doc ->> '$.name' END AS name,
    CASE WHEN json_type(doc, '$.email') = 'VARCHAR' THEN doc ->> '$.email' END AS email
FROM (
    SELECT
        *,
        CASE WHEN json_valid(payload) THEN
            CASE WHEN json_type(payload) = 'OBJECT' THEN payload END
        END AS doc
    FROM entry_states
    WHERE NOT acknowledged
)
