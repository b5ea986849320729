"""Explore, model and cluster large tables on Spark."""

import sys

from pyspark import cloudpickle

from tabulyst.session import build_session

__version__ = "0.1.0"
__all__ = ["build_session"]

# Pickle task functions by value, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
