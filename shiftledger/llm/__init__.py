"""Operators that prepare a text corpus for training language models.

Spark handles partitioning and shuffling; each task processes text as Arrow and NumPy arrays.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
