"""Detect order lines that satisfy all constraints but look like data entry errors."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmart.functions.money import net_amount
from spendmart.operators.frames import join_aggregate
from spendmart.operators.quantiles import compute_exact_quantiles

_ORDER_LINE_COLUMNS = ("order_id", "product_id", "unit_price", "quantity", "discount")


def double_entries(details: DataFrame) -> DataFrame:
    """Return lines that duplicate an earlier line of the same order on product, price, quantity and discount."""
    lines = details.filter("order_id IS NOT NULL AND product_id IS NOT NULL")
    duplicate_groups = (
        lines.groupBy(
            *(F.col(name).alias(f"twin_{name}") for name in _ORDER_LINE_COLUMNS)
        )
        .agg(F.min("id").alias("original_line_id"), F.count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    return (
        join_aggregate(
            lines,
            duplicate_groups,
            F.expr(
                " AND ".join(f"{name} <=> twin_{name}" for name in _ORDER_LINE_COLUMNS)
            ),
        )
        .filter("id != original_line_id")
        .withColumn("net_amount", net_amount())
        .selectExpr(
            "id AS line_id",
            "original_line_id",
            "order_id",
            "product_id",
            "group_size",
            "net_amount",
        )
    )


def price_outliers(
    details: DataFrame, factor: int = 10, min_lines: int = 5
) -> DataFrame:
    """Return lines priced at least ``factor`` times, or at most 1/``factor`` of, their product's median price.

    The median is used because the outliers themselves would distort a mean. Products with fewer than ``min_lines``
    priced lines are skipped because they have no reliable baseline yet.
    """
    lines = details.filter("product_id IS NOT NULL AND unit_price > 0")
    medians = compute_exact_quantiles(
        lines, ["product_id"], "unit_price", {"usual_price": Fraction(1, 2)}
    )
    medians = medians.withColumnRenamed("value_count", "product_lines")
    price = F.col("unit_price")
    median_price = F.col("usual_price")
    return (
        join_aggregate(
            lines, medians.filter(F.col("product_lines") >= min_lines), "product_id"
        )
        .withColumn(
            "direction",
            F.when(price >= median_price * factor, "high").when(
                price * factor <= median_price, "low"
            ),
        )
        .filter("direction IS NOT NULL")
        .selectExpr(
            "id AS line_id",
            "product_id",
            "unit_price",
            "usual_price",
            "direction",
            "product_lines",
        )
    )
