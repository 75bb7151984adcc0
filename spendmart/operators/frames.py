"""Helpers for creating and combining DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    null_exprs = [
        f"cast(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return spark.range(1).selectExpr(*null_exprs).filter("false")


def create_labels_df(
    spark: SparkSession, col_name: str, labels: Iterable[str]
) -> DataFrame:
    """Create a DataFrame with one row per label, for reports that also list labels with no data."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(labels))).alias(col_name)
    )


def join_aggregate(
    df: DataFrame, aggregated_df: DataFrame, on, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a DataFrame that was just aggregated by the join key, allowing skew join optimization.

    Spark would reuse the aggregation's partitioning, but it can only split a hot key across tasks if both sides are
    shuffled for the join. Rebalancing ``aggregated_df``, the smaller side, forces that shuffle.
    """
    return df.join(aggregated_df.hint("rebalance"), on, how)
