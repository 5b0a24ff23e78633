"""Operators: functions of DataFrames that return DataFrames.

Code that runs in Python workers is pickled by value, so executors need no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
