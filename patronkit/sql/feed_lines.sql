-- Every feed line with its members; user_id is null unless the line is valid.
SELECT
    line_id,
    body,
    CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS doc,
    CASE WHEN json_type(doc, '$.user_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
        THEN nullif(doc ->> '$.user_id', '') END AS user_id,
    CASE WHEN json_type(doc, '$.name') = 'VARCHAR' THEN doc ->> '$.name' END AS name,
    CASE WHEN json_type(doc, '$.email') = 'VARCHAR' THEN doc ->> '$.email' END AS email,
    CASE WHEN json_type(doc, '$.phone') = 'VARCHAR' THEN doc ->> '$.phone' END AS phone,
    CASE WHEN json_type(doc, '$.custom_attributes.guest_id') = 'VARCHAR'
        THEN doc ->> '$.custom_attributes.guest_id' END AS guest_id,
    doc ->> '$.custom_attributes.purchase_times' AS times_text,
    CASE json_type(doc, '$.custom_attributes.purchase_times')
        WHEN 'VARCHAR' THEN TRY_CAST(regexp_extract(times_text, '^\s*([+-]?[0-9]+)', 1) AS BIGINT)
        WHEN 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST(times_text AS DOUBLE)) AS BIGINT)
        ELSE TRY_CAST(times_text AS BIGINT)
    END AS purchase_times
FROM profile_feed
