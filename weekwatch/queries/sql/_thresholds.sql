-- Interpolated percentiles of the validation errors.
SELECT aligned, source, percentile, n AS validation_rows,
    errors[below + 1] + (errors[least(below + 2, n)] - errors[below + 1]) * ((n - 1) * percentile % 100) / 100 AS threshold
FROM (
    SELECT *, (n - 1) * percentile // 100 AS below
    FROM (
        SELECT aligned, source, count(*) AS n, list_sort(list(mean_square)) AS errors,
            unnest([80, 90, 95, 98, 99]) AS percentile
        FROM _split_scores
        WHERE part = 'validation'
        GROUP BY aligned, source
    )
)
