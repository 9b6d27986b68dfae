SELECT user_name, CAST(date_trunc('week', event_time) AS DATE) AS week_start,
    count(activity) AS file_ops,
    count(*) FILTER (lower(activity) = 'write') AS file_writes,
    CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes_total
FROM file_log
WHERE user_name IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
