-- The authentication rows that have a user and a time.
SELECT *, CAST(date_trunc('week', event_time) AS DATE) AS week_start,
    coalesce(lower(status) IN ('success', 'ok', 'true', '1'), false) AS succeeded
FROM auth_log
WHERE user_name IS NOT NULL AND event_time IS NOT NULL
