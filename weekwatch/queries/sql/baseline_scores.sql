SELECT source, entity_key, split,
    list_avg([value * value FOR value IN z]) AS mean_square, list_max([abs(value) FOR value IN z]) AS max_abs
FROM standardized_features JOIN split_profiles USING (source, entity_key)
