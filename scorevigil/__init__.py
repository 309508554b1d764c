"""Monitoring of a binary fraud model on Spark: exact metrics, drift, label delay and publishing."""

import sys

from pyspark import cloudpickle

from scorevigil.config import VARIANTS, Roles, Settings, Variant
from scorevigil.session import build_session
from scorevigil.sources.tables import Tables

__all__ = ["VARIANTS", "Roles", "Settings", "Tables", "Variant", "build_session"]

# Pickle the library's code by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
