WITH different AS (
    SELECT 'logon' AS log_name, count(*) AS n FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM logon_log)
    UNION ALL SELECT 'file', count(*) FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM file_log)
    UNION ALL SELECT 'device', count(*) FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM device_log)
    UNION ALL SELECT 'auth', count(*) FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM auth_log)
    UNION ALL SELECT 'mail', count(*) FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM mail_log)
)
SELECT log_name,
    count(event_id) AS total_rows,
    count(event_id) FILTER (event_time IS NULL) AS no_time,
    count(event_time) FILTER (user_name IS NULL) AS no_user,
    count(entity_key) AS usable_rows,
    count(event_id) - n AS repeated_rows,
    count(entity_key) FILTER (date_trunc('week', received_at) > week_start) AS late_rows,
    min(event_time) FILTER (user_name IS NOT NULL) AS first_time,
    max(event_time) FILTER (user_name IS NOT NULL) AS last_time
FROM different LEFT JOIN _all_events USING (log_name)
GROUP BY log_name, n
