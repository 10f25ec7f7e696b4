"""Network intrusion detection and analytics on Spark SQL, Structured Streaming and MLlib."""

import sys

from pyspark import cloudpickle

# Pickle by value the few functions that run inside tasks, so executors need numpy and
# pyarrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
