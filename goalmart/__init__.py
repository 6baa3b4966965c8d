"""Spark jobs that track measured indicators against yearly targets in a Parquet lake."""

import sys

from pyspark import cloudpickle

__version__ = "1.0.0"

# Pickle the few Python functions used in tasks by value, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
