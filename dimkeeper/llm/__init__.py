"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. Its helpers are pickled by value with the tasks
that use them, so executors need only numpy, pyarrow, xxhash and regex.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
