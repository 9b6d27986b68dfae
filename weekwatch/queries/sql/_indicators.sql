-- The built-in rules and their tags, on all features and on those of the scoring sources only.
SELECT *, list_sort([tag FOR tag IN [
        IF(offhours_access, 'Credential Access | Valid Accounts (T1078)', NULL),
        IF(multi_host_access, 'Lateral Movement | Remote Services / Lateral Movement (T1021)', NULL),
        IF(write_burst, 'Collection | Data from Local System (T1005)', NULL),
        IF(large_bytes, 'Exfiltration | Exfiltration Over Network (T1041)', NULL),
        IF(usb_activity, 'Exfiltration | Exfiltration via Removable Media (T1052)', NULL),
        IF(auth_fail_spike, 'Credential Access | Brute Force (T1110)', NULL),
        IF(low_success_rate, 'Credential Access | Password Spraying/Guessing (T1110)', NULL),
        IF(night_auth_spike, 'Defense Evasion | Use of Unusual Hours (T1036)', NULL),
        IF(host_sprawl, 'Lateral Movement | Internal Pivoting / Discovery (T1046)', NULL),
        IF(neg_keyword_spike, 'Collection | Sensitive Data Signals in Email (—)', NULL),
        IF(email_surge, 'Collection | Bulk Emailing (Staging) (—)', NULL)
    ] IF tag IS NOT NULL]) AS tags
FROM (
    SELECT scored_only, entity_key,
        (offhour_logons >= 3) IS TRUE AS offhours_access,
        (unique_pcs >= 4) IS TRUE AS multi_host_access,
        (file_writes >= 40 OR file_ops >= 100) IS TRUE AS write_burst,
        (bytes_total >= 500000000) IS TRUE AS large_bytes,
        (usb_mounts >= 1) IS TRUE AS usb_activity,
        (auth_events - auth_success >= 6) IS TRUE AS auth_fail_spike,
        (success_rate < 0.75) IS TRUE AS low_success_rate,
        (night_auth >= 5) IS TRUE AS night_auth_spike,
        (uniq_src >= 5 OR uniq_dst >= 7) IS TRUE AS host_sprawl,
        (kw_hits >= 5) IS TRUE AS neg_keyword_spike,
        (emails >= 80) IS TRUE AS email_surge
    FROM (
        SELECT false AS scored_only, * EXCLUDE (user_name, week_start) FROM combined_profile
        UNION ALL SELECT true, * FROM scored_evidence
    )
)
