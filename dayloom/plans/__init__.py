"""Batch jobs, with one package per source.

Each job is a function that takes ``(spark, data_dir)``, where ``data_dir`` is the landing zone, and
returns a DataFrame. Jobs that write output also take ``lake_dir``. Jobs are composed of plain
DataFrame transformations that can also be used independently.
"""
