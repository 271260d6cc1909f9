"""Whole-slide image studies on Spark: cohorts, tiles, feature bags, MIL models and metrics."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task functions by value so executors do not need this package installed.
# Tasks must not use top-level functools.cache functions, which are still pickled by reference.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
