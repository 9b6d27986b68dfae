"""Structured Streaming jobs that incrementally update profiles, alerts and scores."""
