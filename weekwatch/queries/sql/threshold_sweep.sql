SELECT source, percentile, threshold, count(*) AS test_rows,
    count(*) FILTER (mean_square > threshold) AS flagged,
    count(DISTINCT user_name) FILTER (mean_square > threshold) AS flagged_users,
    flagged / test_rows AS flag_rate
FROM baseline_scores
JOIN _feature_vectors USING (source, entity_key)
JOIN _thresholds USING (source)
WHERE split = 'test' AND NOT aligned
GROUP BY source, percentile, threshold
