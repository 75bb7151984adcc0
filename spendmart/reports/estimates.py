"""Approximate metrics from mergeable, bounded-size sketches, for when exact results don't justify a full shuffle."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmart.reports.summaries import period_level, add_year_and_month
from spendmart.storage.table import TableSpec
from spendmart.warehouse.star import StarSchema

CUSTOMER_SKETCHES = TableSpec(
    "monthly_customer_sketches",
    "category_name string, year int, month_num int, line_count bigint, customers binary",
)

# 2^13 HyperLogLog registers: at most 8 KB per sketch, for a standard error of 1.15%.
_REGISTER_BITS = 13

# Limits the relative rank error of approximate quantiles to 1/2000.
_QUANTILE_ACCURACY = 2000

# A frequent-items sketch with n counters has a maximum count error of this factor * total rows / n.
_COUNT_ERROR_FACTOR = 3.5

# Number of per-partition sketches in each intermediate merge, so that no single task has to merge them all.
_SKETCHES_PER_MERGE = 512


def build_monthly_customer_sketches(star: StarSchema) -> DataFrame:
    """Build the ``CUSTOMER_SKETCHES`` rows: one HyperLogLog sketch of customers per category and month."""
    by_category_month = add_year_and_month(star.lines("category_name")).groupBy(
        "category_name", "year", "month_num"
    )
    return by_category_month.agg(
        F.count("*").alias("line_count"),
        F.hll_sketch_agg("customer_key", _REGISTER_BITS).alias("customers"),
    )


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per category by month, by year and overall by merging the monthly sketches."""
    group_cols = ["category_name", "year", "month_num"]
    period_counts = sketches.groupingSets(
        [group_cols, group_cols[:2], group_cols[:1]], *group_cols
    ).agg(
        F.sum("line_count").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers"),
    )
    return period_counts.select(period_level(), "*")


def estimate_line_value_quantiles(star: StarSchema) -> DataFrame:
    """Estimate p50, p90 and p99 of line net amount per category and year, along with the exact min and max."""
    percentiles = (50, 90, 99)
    by_category_year = star.lines("category_name").groupBy(
        "category_name", F.year("order_date").alias("year")
    )
    summaries = by_category_year.agg(
        F.count("*").alias("line_count"),
        F.min("net_amount").alias("min_net"),
        F.max("net_amount").alias("max_net"),
        F.percentile_approx(
            "net_amount", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
        ).alias("estimates"),
    )
    percentile_cols = {
        f"p{p}_net": F.col("estimates")[i] for i, p in enumerate(percentiles)
    }
    return summaries.withColumns(percentile_cols).drop("estimates")


def find_frequent_products(
    order_details: DataFrame, min_support: float = 0.001
) -> DataFrame:
    """Find the products on at least a ``min_support`` fraction of order lines, in a single pass.

    Every such product is returned, and none below half of ``min_support``. The sketch is sized for an error below a
    quarter of ``min_support``, so filtering at three quarters satisfies both guarantees.
    """
    num_counters = math.ceil(4 * _COUNT_ERROR_FACTOR / min_support)
    top_k = math.ceil(2 / min_support)
    sketches = (
        order_details.filter("product_id IS NOT NULL")
        .withColumn("merge", F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE))
        .groupBy("merge")
        .agg(
            F.expr(f"approx_top_k_accumulate(product_id, {num_counters}) AS sketch"),
            F.count("*").alias("lines"),
        )
    )
    return (
        # Group by a constant so that empty input produces no rows; Spark can't combine zero sketches.
        sketches.groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
            F.sum("lines").alias("total_lines"),
        )
        .selectExpr(f"inline(approx_top_k_estimate(sketch, {top_k}))", "total_lines")
        .toDF("product_id", "approx_lines", "total_lines")
        .filter(F.col("approx_lines") >= 0.75 * min_support * F.col("total_lines"))
    )
