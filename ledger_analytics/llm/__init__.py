"""Operators that prepare text and web pages as training data for language models.

Every operator takes and returns DataFrames.  Functions that run in Python
workers are shipped by value, so workers need only the third-party libraries,
not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
