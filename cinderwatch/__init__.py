"""Fire-risk monitoring on Spark: sensor streams, camera detections and service metrics."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
