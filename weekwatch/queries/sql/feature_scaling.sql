SELECT source, feature, avg(value) AS mean, IF(min(value) = max(value), 0, stddev_pop(value)) AS deviation
FROM _feature_values
GROUP BY ALL
