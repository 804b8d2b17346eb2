"""Operators that prepare a text corpus for training a language model.

Nothing else in the library imports this package. Its code is pickled by value with each task, so
executors need NumPy, pandas, PyArrow, tokenizers and xxhash installed, but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
