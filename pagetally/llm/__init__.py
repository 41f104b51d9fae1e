"""Operators for preparing language-model training data with Spark.

Their task functions travel to the executors by value, so a cluster needs numpy,
pyarrow, pandas and zstandard there, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
