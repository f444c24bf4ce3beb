"""Operators that prepare text corpora for language-model training."""

import sys

from pyspark import cloudpickle

# Functions go to the executors by value, which therefore need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
