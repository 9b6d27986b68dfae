-- The test rows' flags and scaled scores, under both splits.
SELECT aligned, source, entity_key, CAST(mean_square > threshold AS INT) AS ae_flag,
    (max_abs - min(max_abs) OVER own) / (max(max_abs) OVER own - min(max_abs) OVER own + 1e-9) AS iso,
    mean_square AS ae_err
FROM _split_scores JOIN _thresholds USING (aligned, source)
WHERE part = 'test' AND percentile = 95
WINDOW own AS (PARTITION BY aligned, source)
