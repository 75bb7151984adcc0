"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmart.operators.ordered import group_sum, running_sum, with_window_measures
from spendmart.storage.scratch import materialize


def compute_exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, Fraction],
) -> DataFrame:
    """Compute ``value_count`` and one quantile column per entry of ``probabilities`` for each group, ignoring nulls.

    Each quantile is the smallest value whose cumulative fraction of rows is at least the given probability.

    Spark's built-in ``percentile`` holds all values of a group in one task's memory. This instead builds a histogram
    and runs a distributed cumulative sum over the counts.
    """
    histogram = materialize(
        df.filter(F.isnotnull(value_col)).groupBy(*group_cols, value_col).count()
    )
    cumulative_df = with_window_measures(
        histogram,
        group_cols,
        [value_col],
        up_to_here=running_sum("count"),
        in_group=group_sum("count"),
    )
    quantiles = (
        quantile_from_cumulative(
            value_col, probability, "up_to_here", "in_group"
        ).alias(name)
        for name, probability in probabilities.items()
    )
    return cumulative_df.groupBy(*group_cols).agg(
        F.sum("count").alias("value_count"), *quantiles
    )


def quantile_from_cumulative(
    value_col: str, probability: Fraction, cumulative_col: str, total_col: str
) -> Column:
    """Return an aggregate for the minimum ``value_col`` where ``cumulative_col >= probability * total_col``."""
    return F.min(
        F.when(
            F.col(cumulative_col) * probability.denominator
            >= F.col(total_col) * probability.numerator,
            F.col(value_col),
        )
    )
