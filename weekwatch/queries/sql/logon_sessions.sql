SELECT user_name, pc, event_time AS logon_time,
    IF(lead(is_logoff) OVER seat, lead(event_time) OVER seat, NULL) AS logoff_time,
    (epoch_us(logoff_time) - epoch_us(event_time)) // 1000000 AS seconds,
    hour(event_time) NOT BETWEEN 8 AND 19 AS off_hours
FROM (
    SELECT DISTINCT user_name, pc, event_time, lower(activity) = 'logoff' AS is_logoff
    FROM logon_log
    WHERE user_name IS NOT NULL AND pc IS NOT NULL AND event_time IS NOT NULL AND lower(activity) IN ('logon', 'logoff')
)
WINDOW seat AS (PARTITION BY user_name, pc ORDER BY event_time, is_logoff)
QUALIFY NOT is_logoff
