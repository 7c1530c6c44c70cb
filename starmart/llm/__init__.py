"""Operators that prepare a text corpus for training language models.

They take DataFrames with a ``text`` column and, where document identity matters, an integer ``doc_id``.
"""

import sys

from pyspark import cloudpickle

# Pickle the numpy kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
