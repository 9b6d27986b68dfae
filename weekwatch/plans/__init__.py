"""Batch jobs that compose operators and models into end-to-end pipelines."""
