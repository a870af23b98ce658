"""Operators that prepare a text corpus for training a language model."""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors do not need it installed. These functions must reference
# other functions directly: going through a module would also serialize all of that module's imports.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
