"""Workout pipelines: list, fetch and ingest documents, load two tables, and report on training."""
