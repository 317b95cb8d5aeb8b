SELECT
    sent_at::DATE AS sent_on,
    coalesce(nullif(lower(trim(error, ' ')), ''), 'unknown') AS cause,
    count(*) AS failures,
    count(DISTINCT profile_key) AS profiles,
    count(*) / any_value(sends_that_day) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY sent_at::DATE) AS sends_that_day FROM receipts)
WHERE ok IS NOT TRUE
GROUP BY sent_on, cause
