WITH visits AS (
    SELECT DISTINCT user_name, week_start, dest_host FROM _auth_attempts WHERE dest_host IS NOT NULL
)
SELECT user_name, weeks.week_start,
    count(*) FILTER (visits.week_start = weeks.week_start) AS hosts,
    count(DISTINCT dest_host) - count(DISTINCT dest_host) FILTER (visits.week_start < weeks.week_start) AS new_hosts,
    count(DISTINCT dest_host) AS known_hosts
FROM (SELECT DISTINCT user_name, week_start FROM visits) AS weeks JOIN visits USING (user_name)
WHERE visits.week_start <= weeks.week_start
GROUP BY ALL
