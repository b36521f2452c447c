"""Operators for building language-model training data from large document collections.

Each module holds one operator that takes and returns DataFrames. ``jobs``
applies the operators to stored tables.
"""

import sys

from pyspark import cloudpickle

# Functions of this package run in Python workers. Pickling them by value lets
# workers run them even where the package is not installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
