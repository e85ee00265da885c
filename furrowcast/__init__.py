"""Irrigation modelling and crop photo classification for many farm sites, on PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle helpers by value in task closures, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
