"""Match products across shops by their ingredient lists, on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few helpers that run in Python workers are serialized with their tasks.
# Executors need this package's dependencies installed, but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
