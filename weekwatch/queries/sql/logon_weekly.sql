SELECT user_name, CAST(date_trunc('week', event_time) AS DATE) AS week_start,
    count(*) FILTER (lower(activity) = 'logon') AS logons,
    count(*) FILTER (lower(activity) = 'logoff') AS logoffs,
    count(DISTINCT pc) AS unique_pcs,
    count(*) FILTER (hour(event_time) NOT BETWEEN 8 AND 19) AS offhour_logons
FROM logon_log
WHERE user_name IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
