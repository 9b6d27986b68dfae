SELECT user_name, present.week_start, feature, CAST(present.value AS BIGINT) AS observed,
    CAST(count(*) AS INT) AS history_weeks, avg(past.value) AS history_mean, stddev_pop(past.value) AS history_std,
    IF(min(past.value) = max(past.value), NULL, (observed - history_mean) / history_std) AS deviation
FROM _feature_values AS present JOIN _feature_values AS past USING (source, user_name, feature)
WHERE source = 'host' AND present.week_start - past.week_start BETWEEN 7 AND 56
GROUP BY user_name, present.week_start, feature, present.value
HAVING count(*) >= 4
