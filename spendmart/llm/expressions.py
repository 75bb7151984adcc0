"""Column expression helpers for operators that use only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    A separate column doesn't guarantee this: the optimizer may inline its expression into the higher-order function
    that uses it, where it is re-evaluated for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]
