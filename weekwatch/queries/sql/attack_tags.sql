SELECT entity_key, tags FROM _indicators WHERE NOT scored_only
