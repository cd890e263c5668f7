"""Detect GNSS spoofing in receiver tracking logs with Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the Arrow UDFs by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
