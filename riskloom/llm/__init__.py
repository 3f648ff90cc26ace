"""Operators that turn a text corpus into training data for language models.

Nothing else in the library imports this subpackage. See ``documents`` for how all operators handle
nulls, duplicate rows and extra columns.
"""

import sys

from pyspark import cloudpickle

# Pickle helpers by value with each task, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
