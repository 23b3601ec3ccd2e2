"""Models trained on data from all subjects, using Spark ML and plain aggregations.

Each job fits on training rows only, writes its predictions to the report ``<name>`` and writes
holdout metrics to ``<name>_scores``. Models are saved under ``models/`` in the lake.
"""
