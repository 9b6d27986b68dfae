"""Anomaly detectors and clustering, trained and applied as Spark jobs."""
