SELECT * EXCLUDE (aligned) FROM _flags WHERE NOT aligned
