"""Statistical fits, searches and simulations over rates and populations."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run inside tasks by value, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
