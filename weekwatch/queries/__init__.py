"""Predefined queries over a folder of the collector's tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that also persist or export data
accept an optional output folder, which defaults to a new folder under ``spark.checkpoint.dir``.
"""
