"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

A job reads the stored tables it needs (``log_events``, ``baseline_logs``,
``landing_lines``, ``service_repos``, ``sent_incidents``), applies the
operators with their production defaults and returns a DataFrame. Jobs that
write tables put them in a new folder under ``spark.checkpoint.dir``.
"""
