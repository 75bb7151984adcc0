"""Procurement and vendor-spend analytics on Apache Spark.

The package loads an order system's tables into a star schema, refreshes it, runs data quality checks and builds reports.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
