WITH hits AS (
    SELECT user_name, indicator, week_start FROM _indicator_values JOIN combined_profile USING (entity_key) WHERE fired
), starts AS (
    SELECT * FROM hits EXCEPT SELECT user_name, indicator, week_start + 7 FROM hits
), ends AS (
    SELECT * FROM hits EXCEPT SELECT user_name, indicator, week_start - 7 FROM hits
)
SELECT user_name, indicator, starts.week_start AS first_week, min(ends.week_start) AS last_week,
    CAST((last_week - first_week) // 7 + 1 AS INT) AS weeks
FROM starts JOIN ends USING (user_name, indicator)
WHERE ends.week_start >= starts.week_start
GROUP BY user_name, indicator, starts.week_start
HAVING weeks >= 2
