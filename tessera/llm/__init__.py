"""Operators that prepare a text corpus for language-model training.

Functions that run in Python workers travel by value, so executors need
numpy, pandas, pyarrow, xxhash and tokenizers but no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
