"""Monitoring and anomaly detection for the metric logs of a fleet of hosts, on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few numeric helpers that run inside tasks by value, so executors need only numpy and Arrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
