WITH texts AS MATERIALIZED (
    SELECT
        row_number() OVER () AS row_no,
        doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT *, CASE WHEN count(*) OVER w = 35 THEN string_agg(word, ' ') OVER w END AS content
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW w AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), kept AS (
    SELECT row_no, place, word
    FROM (SELECT *, count(content) OVER (PARTITION BY content) > 1 AS repeated FROM windows)
    QUALIFY NOT bool_or(repeated) OVER (PARTITION BY row_no ORDER BY place ROWS 34 PRECEDING)
), left_over AS (
    SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM kept
    GROUP BY row_no
)
SELECT
    doc_id,
    len(words) AS n_words,
    n_words - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept_text, '')) AS kept_sha256
FROM texts
LEFT JOIN left_over USING (row_no)
