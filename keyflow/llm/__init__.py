"""Operators that prepare web text for language-model training.

Every operator takes and returns DataFrames; nothing outside this package imports it.
Python functions that run inside tasks are shipped to the workers by value, so the
workers need PySpark, PyArrow and NumPy but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
