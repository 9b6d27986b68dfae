"""Output storage: intermediate tables, restartable tables and CSV exports."""
