"""Spark jobs that turn people's life-logging exports into a warehouse, reports and models."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few helpers that run inside tasks by value, so executors don't need dayloom installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
