SELECT entity_key, list_sort(list(DISTINCT rule_name)) AS rule_names,
    list_sort(list(DISTINCT coalesce(tactic, '—') || ' | ' || coalesce(technique, '—') || ' (' || coalesce(tech_id, '—') || ')'))
        AS tags
FROM _feature_values JOIN site_rules USING (feature)
WHERE rule_name IS NOT NULL AND NOT isnan(threshold)
    AND CASE comparison WHEN '>=' THEN value >= threshold WHEN '>' THEN value > threshold
                        WHEN '<=' THEN value <= threshold WHEN '<' THEN value < threshold END
GROUP BY entity_key
