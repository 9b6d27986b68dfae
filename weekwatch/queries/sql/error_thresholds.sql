SELECT source, validation_rows, threshold FROM _thresholds WHERE NOT aligned AND percentile = 95
