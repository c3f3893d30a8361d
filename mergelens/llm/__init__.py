"""Operators that prepare text for training language models."""

import sys

from pyspark import cloudpickle

# Python workers get this package's functions with each task, so executors need no installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
