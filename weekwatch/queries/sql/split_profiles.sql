SELECT source, entity_key,
    CASE WHEN own <= n * 8 // 10 THEN 'train' WHEN own <= n * 8 // 10 + n // 10 THEN 'validation' ELSE 'test' END AS split,
    CASE WHEN shared <= n * 8 // 10 THEN 'train' WHEN shared <= n * 8 // 10 + n // 10 THEN 'validation' ELSE 'test' END
        AS aligned_split
FROM (
    SELECT source, entity_key, count(*) OVER (PARTITION BY source) AS n,
        row_number() OVER (PARTITION BY source ORDER BY md5('42' || source || '|' || entity_key), entity_key) AS own,
        row_number() OVER (PARTITION BY source ORDER BY md5('42|' || entity_key), entity_key) AS shared
    FROM _feature_vectors
)
