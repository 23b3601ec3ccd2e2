"""Structured Streaming jobs that incrementally update tables as rows arrive.

Rows can arrive weeks late and must all be processed, so no watermarks are used. To avoid double
counting on batch replay, sums and counts are kept in Spark's checkpointed state store and only their
current values are written. All writes are idempotent, so a restart never loses or duplicates data.

Each ``maintain_...`` function takes streaming DataFrames and returns a writer that can be started
with any trigger. The jobs use it to process all available data and then stop.
"""
