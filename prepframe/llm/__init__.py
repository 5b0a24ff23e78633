"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a function of a DataFrame; ``queries`` applies them to the tables
of a folder.  Code that runs in Python workers is pickled by value, so executors need no installed
copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
