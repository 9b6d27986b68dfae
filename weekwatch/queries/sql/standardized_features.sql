SELECT source, entity_key, list(value ORDER BY nth) AS features,
    list(IF(deviation = 0, 0, (value - mean) / deviation) ORDER BY nth) AS z
FROM _feature_values JOIN feature_scaling USING (source, feature)
GROUP BY ALL
