SELECT
    time_bucket(INTERVAL 15 MINUTE, sent_at) - to_minutes(earlier) AS window_start,
    count(*) AS sends,
    count(*) FILTER (ok IS NOT TRUE) AS failures,
    failures / sends AS failure_rate,
    2 * failures > sends AS alarm
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM receipts)
GROUP BY window_start
