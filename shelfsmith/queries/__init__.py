"""Predefined queries that use the default settings. Each takes a SparkSession and the warehouse directory.

Queries that run a job write to a new output directory under ``spark.checkpoint.dir``. To customize the
directory or the settings, call the functions in ``shelfsmith.jobs`` and ``shelfsmith.streaming`` directly.
"""
