WITH tested AS (
    SELECT source, combined_profile.* FROM combined_profile JOIN split_profiles USING (entity_key) WHERE split = 'test'
)
SELECT *
FROM (
    SELECT entity_key, logons, logoffs, unique_pcs, offhour_logons, file_ops, file_writes, bytes_total, usb_events, usb_mounts
    FROM tested WHERE source = 'host'
)
FULL JOIN (
    SELECT entity_key, auth_events, auth_success, uniq_src, uniq_dst, night_auth, success_rate
    FROM tested WHERE source = 'auth'
) USING (entity_key)
FULL JOIN (SELECT entity_key, emails, mean_len, kw_hits FROM tested WHERE source = 'mail') USING (entity_key)
