SELECT source, feature, week_start, count(*) AS user_weeks, avg(value) AS week_mean, median(value) AS week_median,
    mean AS overall_mean, deviation AS overall_std, IF(deviation = 0, 0, (avg(value) - mean) / deviation) AS shift
FROM _feature_values JOIN feature_scaling USING (source, feature)
GROUP BY source, feature, week_start, mean, deviation
