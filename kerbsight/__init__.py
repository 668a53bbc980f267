"""Traffic-camera analytics on Spark: congestion, speeds, reports and detector training data."""

import sys

from pyspark import cloudpickle

# Pickle the Python helpers used in tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
