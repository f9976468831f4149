"""Readers and writers for files, catalog tables, databases and topics.

Functions of this package that run inside tasks travel to the executors by value, so these need only
the third-party libraries, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
