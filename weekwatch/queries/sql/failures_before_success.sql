SELECT failure.user_name, success_time, count(*) AS failures,
    min(event_time) AS first_failure, count(DISTINCT source_host) AS source_hosts
FROM (SELECT * FROM _auth_attempts WHERE NOT succeeded) AS failure
ASOF JOIN (SELECT DISTINCT user_name, event_time AS success_time FROM _auth_attempts WHERE succeeded) AS success
    ON failure.user_name = success.user_name AND event_time <= success_time
GROUP BY ALL
HAVING count(*) >= 6
