SELECT user_name, week_start,
    count(subject) AS emails, avg(body_len) AS mean_len, count(*) FILTER (kw_hit = 1) AS kw_hits
FROM _mail_messages
WHERE user_name IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
