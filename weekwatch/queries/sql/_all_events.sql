-- Every row of the five logs in one shape.
SELECT *, CAST(date_trunc('week', event_time) AS DATE) AS week_start,
    user_name || '|' || strftime(date_trunc('week', event_time), '%Y-%m-%d') AS entity_key
FROM (
    SELECT 'logon' AS log_name, event_id, user_name, event_time, received_at, pc AS host, activity AS detail,
        hour(event_time) NOT BETWEEN 8 AND 19 AS off_hours, NULL AS bytes, NULL AS kw_hit
    FROM logon_log
    UNION ALL
    SELECT 'file', event_id, user_name, event_time, received_at, pc, activity, NULL, bytes, NULL FROM file_log
    UNION ALL
    SELECT 'device', event_id, user_name, event_time, received_at, pc, activity, NULL, NULL, NULL FROM device_log
    UNION ALL
    SELECT 'auth', event_id, user_name, event_time, received_at, dest_host, status,
        hour(event_time) NOT BETWEEN 7 AND 20, NULL, NULL
    FROM auth_log
    UNION ALL
    SELECT 'mail', event_id, user_name, event_time, received_at, NULL, subject, NULL, NULL, kw_hit FROM _mail_messages
)
