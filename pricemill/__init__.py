"""End-of-day share prices on Spark: load, clean, adjust for corporate actions and analyse."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run in Python workers by value, so executors don't need
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
