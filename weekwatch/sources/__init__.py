"""Readers that turn collected tables, CSV files and ZIP bundles into typed events."""
