SELECT * EXCLUDE (scored_only, tags) FROM _indicators WHERE NOT scored_only
