"""Weekly behaviour profiles, anomaly scores and attack-technique tags from security logs."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run inside tasks by value, so executors need NumPy and
# PyArrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
