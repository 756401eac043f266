"""Retail pattern mining on Spark: clean sales exports, mine them, and query the results."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors need NumPy and Arrow installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
