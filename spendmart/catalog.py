"""Registry of predefined queries by name. Each takes a session and a source directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spendmart.models import queries as models
from spendmart.plans import queries as plans
from spendmart.quality import queries as quality
from spendmart.reports import queries as reports
from spendmart.sourcing import queries as sourcing
from spendmart.streaming import queries as streaming
from spendmart.warehouse import queries as warehouse

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (plans, warehouse, reports, quality, sourcing, models, streaming)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
