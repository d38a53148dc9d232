"""Catalogue snapshots and price-change analytics for retail listing crawls, on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value so that the few Python helpers used inside tasks are serialized with
# them, and executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
