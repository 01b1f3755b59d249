"""Preparation of training text at corpus scale: one module for each operator.

Every operator takes DataFrames, lets Spark divide and shuffle the rows, and
returns a DataFrame. ``jobs`` binds the operators to the tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Code of this package also runs inside Python workers. Shipping it by value
# lets a session use it where the package is not installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
