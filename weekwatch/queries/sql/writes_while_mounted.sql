WITH mounts AS (
    SELECT mount.user_name, mount.pc, mount.event_time AS mount_time,
        least(min(later.event_time), mount.event_time + INTERVAL 12 HOURS) AS end_time
    FROM device_log AS mount
    LEFT JOIN device_log AS later ON later.user_name = mount.user_name AND later.pc = mount.pc
        AND later.event_time > mount.event_time AND lower(later.activity) IN ('mount', 'unmount')
    WHERE lower(mount.activity) = 'mount'
        AND mount.user_name IS NOT NULL AND mount.pc IS NOT NULL AND mount.event_time IS NOT NULL
    GROUP BY mount.user_name, mount.pc, mount.event_time
)
SELECT mounts.*, count(event_time) AS writes, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes_written
FROM mounts
LEFT JOIN file_log ON file_log.user_name = mounts.user_name AND file_log.pc = mounts.pc
    AND lower(activity) = 'write' AND event_time >= mount_time AND event_time < end_time
GROUP BY ALL
