SELECT user_name, CAST(date_trunc('week', event_time) AS DATE) AS week_start,
    count(activity) AS usb_events,
    count(*) FILTER (lower(activity) = 'mount') AS usb_mounts
FROM device_log
WHERE user_name IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
