SELECT logon_weekly.*,
    coalesce(file_ops, 0) AS file_ops, coalesce(file_writes, 0) AS file_writes, coalesce(bytes_total, 0) AS bytes_total,
    coalesce(usb_events, 0) AS usb_events, coalesce(usb_mounts, 0) AS usb_mounts
FROM logon_weekly
LEFT JOIN file_weekly USING (user_name, week_start)
LEFT JOIN device_weekly USING (user_name, week_start)
