-- The vote and the composite score, under both splits.
SELECT aligned, entity_key,
    max(ae_flag) FILTER (source = 'host') AS host_ae_flag,
    max(iso) FILTER (source = 'host') AS host_iso,
    max(ae_err) FILTER (source = 'host') AS host_ae_err,
    max(ae_flag) FILTER (source = 'auth') AS auth_ae_flag,
    max(iso) FILTER (source = 'auth') AS auth_iso,
    max(ae_err) FILTER (source = 'auth') AS auth_ae_err,
    max(ae_flag) FILTER (source = 'mail') AS mail_ae_flag,
    max(iso) FILTER (source = 'mail') AS mail_iso,
    max(ae_err) FILTER (source = 'mail') AS mail_ae_err,
    CAST(count(*) AS INT) AS models_present,
    CAST(sum(ae_flag) AS INT) AS votes,
    CAST(avg(ae_flag) >= 0.5 AS INT) AS fused_flag,
    (avg(ae_err) + avg(iso)) / 2 AS composite_score
FROM _flags
GROUP BY aligned, entity_key
