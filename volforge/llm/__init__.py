"""Operators for preparing training text at scale.

Functions of this package run inside Spark tasks. They are shipped to the executors by value, so a cluster needs
no copy of the library on its workers, only numpy, pyarrow and zstandard.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
