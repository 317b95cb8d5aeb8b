-- For sources that are plain names.
WITH texts AS MATERIALIZED (
    SELECT
        row_number() OVER () AS row_no,
        doc_id,
        nullif(lower(trim(source)), '') AS domain,
        coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [l FOR l IN string_split(body, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT row_no, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS content
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW w AS (PARTITION BY row_no ORDER BY place)
), covered AS (
    SELECT row_no, count(DISTINCT place + shift) AS n_covered
    FROM (
        SELECT * FROM windows QUALIFY count(content) OVER (PARTITION BY row_no, content) > 1
    ), range(3) AS shifts(shift)
    GROUP BY row_no
), judged AS (
    SELECT
        doc_id,
        domain,
        len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_covered, 0) AS n_repeat_words,
        n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
        concat_ws(
            ',',
            CASE WHEN n_words < 50 THEN 'few_words' END,
            CASE WHEN 2 * n_repeat_words > n_words THEN 'repeats' END,
            CASE WHEN 4 * n_symbols > n_words THEN 'symbols' END,
            CASE WHEN 2 * len(regexp_extract_all(body, '\p{Lu}')) > word_chars THEN 'shouting' END,
            CASE WHEN 2 * n_dup_lines > len(lines) THEN 'duplicate_lines' END,
            CASE WHEN word_chars NOT BETWEEN 2 * n_words AND 20 * n_words THEN 'word_length' END
        ) AS failed_rules
    FROM texts
    LEFT JOIN covered USING (row_no)
), hosts AS (
    SELECT domain, count(*) AS size, count(*) FILTER (failed_rules <> '') / size AS rate
    FROM judged
    WHERE domain IS NOT NULL
    GROUP BY domain
), prior AS (
    SELECT
        avg(rate) AS mean,
        var_pop(rate) - mean * (1 - mean) * avg(1 / size) AS spread,
        CASE
            WHEN spread <= 1e-12 THEN 1000
            ELSE least(greatest(mean * (1 - mean) * (1 - avg(1 / size)) / spread - 1, 1), 1000)
        END AS strength
    FROM hosts
), verdicts AS (
    SELECT
        domain,
        (rate * size + mean * strength) / (size + strength) AS host_failure_rate,
        host_failure_rate > 0.5 AND rate > mean + 1e-9 AS rejected
    FROM hosts, prior
)
SELECT
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    failed_rules = '' AND rejected IS NOT TRUE AS kept,
    failed_rules, domain, host_failure_rate,
    rejected IS TRUE AS host_rejected
FROM judged
LEFT JOIN verdicts USING (domain)
