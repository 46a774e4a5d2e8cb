"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them.

Code that runs in Python workers is pickled by value, so executors need its dependencies but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
