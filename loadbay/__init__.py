"""Loadbay ingests CSV files, table exports and ZIP archives into typed tables."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that the few helpers that run on executors are serialized with the task.
# Executors then need PySpark and PyArrow, but not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
