-- Every user-week with its tags and their distinct tactics.
SELECT user_name, week_start, tags, list_distinct([split_part(tag, ' | ', 1) FOR tag IN tags]) AS tactics
FROM attack_tags JOIN combined_profile USING (entity_key)
