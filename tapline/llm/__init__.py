"""Operators for preparing language-model training data.

Each module holds one operator that takes and returns DataFrames, and the
report that applies it to a folder of tables. Nothing else in the library
imports this package.

The functions that run inside Spark's Python workers are sent by value, so
executors need numpy and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
