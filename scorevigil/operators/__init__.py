"""Reusable DataFrame transformations. None of them reads a source table."""

import sys

from pyspark import cloudpickle

# Pickle the few Python functions that run in tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
