"""Dwell-time analytics on PySpark, correct under late, duplicate and out-of-order pings."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the small amount of Python task code by value, so executors don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
