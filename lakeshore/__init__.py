"""A sales lakehouse and a passage search over support manuals, built on PySpark."""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so they are serialized with each task and executors
# do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
