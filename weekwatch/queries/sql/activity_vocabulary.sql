SELECT log_name, detail AS raw_value, count(*) AS row_count,
    CASE WHEN log_name = 'logon' AND lower(detail) = 'logon' THEN 'logons'
         WHEN log_name = 'logon' AND lower(detail) = 'logoff' THEN 'logoffs'
         WHEN log_name = 'file' AND lower(detail) = 'write' THEN 'file_writes'
         WHEN log_name = 'device' AND lower(detail) = 'mount' THEN 'usb_mounts'
         WHEN log_name = 'auth' AND lower(detail) IN ('success', 'ok', 'true', '1') THEN 'auth_success'
    END AS counted_as
FROM _all_events
WHERE log_name != 'mail' AND detail IS NOT NULL
GROUP BY log_name, detail
