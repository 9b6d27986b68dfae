-- Each test row's two scores with their axis and bin.
SELECT *, CAST(least(floor((value - start) / width + 1e-9), 49) AS INT) AS bin
FROM (
    SELECT *, IF(min(value) OVER axis = max(value) OVER axis, 0.5, 0) AS margin,
        min(value) OVER axis - margin AS start, (max(value) OVER axis + margin - start) / 50 AS width
    FROM (SELECT *, unnest(['ae_err', 'iso']) AS metric, unnest([ae_err, iso]) AS value FROM flagged_scores)
    WINDOW axis AS (PARTITION BY source, metric)
)
