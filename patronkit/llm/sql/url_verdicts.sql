WITH parts AS (
    SELECT
        page_id,
        translate(
            coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path,
        '.' || host AS dotted
    FROM pages
), ruled AS (
    SELECT
        *,
        CASE
            WHEN dotted LIKE '%.example.net' AND path LIKE '/en/%' THEN 'example.net/en/'
            WHEN dotted LIKE '%.example.com' AND path LIKE '/de/%' THEN 'example.com/de/'
            WHEN dotted LIKE '%.org' AND path LIKE '/fr/%' THEN 'org/fr/'
            WHEN dotted LIKE '%.net' AND path LIKE '/%' THEN 'net/'
        END AS rule,
        CASE
            WHEN rule IS NOT NULL THEN NULL
            WHEN dotted LIKE '%-pills.%' THEN '*-pills.*'
            WHEN dotted LIKE '%casino%' THEN '*casino*'
            WHEN dotted LIKE '%-bets.%' THEN '*-bets.*'
            WHEN dotted LIKE '%.adult-%' THEN 'adult-*'
            WHEN dotted LIKE '%.spam-%' THEN 'spam-*'
            WHEN dotted LIKE '%.ads-%' THEN 'ads-*'
        END AS spam_pattern
    FROM parts
)
SELECT
    page_id, host, path, rule,
    CASE
        WHEN rule IN ('net/', 'example.com/de/') OR spam_pattern IS NOT NULL THEN 'block'
        ELSE 'allow'
    END AS verdict,
    spam_pattern
FROM ruled
