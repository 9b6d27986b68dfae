SELECT user_name, week_start,
    count(*) AS auth_events,
    count(*) FILTER (succeeded) AS auth_success,
    count(DISTINCT source_host) AS uniq_src,
    count(DISTINCT dest_host) AS uniq_dst,
    count(*) FILTER (hour(event_time) NOT BETWEEN 7 AND 20) AS night_auth,
    auth_success / auth_events AS success_rate
FROM _auth_attempts
GROUP BY user_name, week_start
