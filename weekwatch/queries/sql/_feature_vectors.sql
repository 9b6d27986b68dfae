-- One row per source and user-week with its unscaled features.
SELECT *, user_name || '|' || strftime(week_start, '%Y-%m-%d') AS entity_key
FROM (
    SELECT 'host' AS source, user_name, week_start,
        ['logons', 'logoffs', 'unique_pcs', 'offhour_logons', 'file_ops', 'file_writes', 'bytes_total',
         'usb_events', 'usb_mounts'] AS names,
        CAST([logons, logoffs, unique_pcs, offhour_logons, file_ops, file_writes, bytes_total,
              usb_events, usb_mounts] AS DOUBLE[]) AS features
    FROM host_profile
    UNION ALL
    SELECT 'auth', user_name, week_start,
        ['auth_events', 'auth_success', 'uniq_src', 'uniq_dst', 'night_auth', 'success_rate'],
        [auth_events, auth_success, uniq_src, uniq_dst, night_auth, success_rate]
    FROM auth_profile
    UNION ALL
    SELECT 'mail', user_name, week_start, ['emails', 'mean_len', 'kw_hits'], [emails, mean_len, kw_hits]
    FROM mail_profile
)
