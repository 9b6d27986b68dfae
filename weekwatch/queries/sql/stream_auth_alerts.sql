SELECT *, auth_events - auth_success >= 6 AS auth_fail_spike, success_rate < 0.75 AS low_success_rate,
    night_auth >= 5 AS night_auth_spike, uniq_src >= 5 OR uniq_dst >= 7 AS host_sprawl
FROM auth_profile
WHERE auth_fail_spike OR low_success_rate OR night_auth_spike OR host_sprawl
