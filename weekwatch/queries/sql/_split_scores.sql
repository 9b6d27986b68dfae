-- The baseline scores under each source's own split and under the aligned one.
SELECT source, entity_key, mean_square, max_abs,
    unnest([false, true]) AS aligned, unnest([split_profiles.split, aligned_split]) AS part
FROM baseline_scores JOIN split_profiles USING (source, entity_key)
