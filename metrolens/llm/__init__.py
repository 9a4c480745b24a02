"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. ``queries`` applies each operator to a whole table.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's kernels by value into task closures, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
