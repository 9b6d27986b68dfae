SELECT * EXCLUDE (aligned) FROM _decisions WHERE aligned
