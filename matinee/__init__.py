"""PySpark data jobs for a movie rating site: ingestion, statistics, recommendations and search."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy kernels by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
