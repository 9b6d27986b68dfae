SELECT entity_key, indicator, log_name, event_id, event_time
FROM _indicator_values JOIN _all_events USING (entity_key)
WHERE fired AND CASE indicator
    WHEN 'offhours_access' THEN log_name = 'logon' AND off_hours
    WHEN 'multi_host_access' THEN log_name = 'logon' AND host IS NOT NULL
    WHEN 'write_burst' THEN log_name = 'file' AND detail IS NOT NULL
    WHEN 'large_bytes' THEN log_name = 'file' AND bytes IS NOT NULL
    WHEN 'usb_activity' THEN log_name = 'device' AND lower(detail) = 'mount'
    WHEN 'night_auth_spike' THEN log_name = 'auth' AND off_hours
    WHEN 'host_sprawl' THEN log_name = 'auth'
    WHEN 'neg_keyword_spike' THEN kw_hit = 1
    WHEN 'email_surge' THEN log_name = 'mail' AND detail IS NOT NULL
    ELSE log_name = 'auth' AND (lower(detail) IN ('success', 'ok', 'true', '1')) IS NOT TRUE
END
