-- One row per source, user-week and feature.
SELECT source, user_name, week_start, entity_key,
    generate_subscripts(names, 1) AS nth, unnest(names) AS feature, unnest(features) AS value
FROM _feature_vectors
