SELECT source_host, window_start, count(DISTINCT user_name) AS users, count(*) AS failures
FROM (
    SELECT *, time_bucket(INTERVAL 30 MINUTES, event_time) - to_minutes(unnest([0, 30])) AS window_start
    FROM _auth_attempts
    WHERE NOT succeeded AND source_host IS NOT NULL
)
GROUP BY ALL
HAVING users >= 6
