"""Change data capture, feed ingestion and news recommendation as plain Spark jobs."""

import sys

from pyspark import cloudpickle

# Pickle by value so executors can run the few NumPy functions without installing this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
