"""Totals and subtotals for dashboards, with exact distinct counts at every level."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmart.functions.money import to_cents, ratio, sum_cents_as_money
from spendmart.session import get_shuffle_partitions
from spendmart.warehouse.star import StarSchema


def period_level() -> Column:
    """Return a row's rollup level (month, year or total), based on whether ``month_num`` and ``year`` are null."""
    return F.expr(
        "CASE WHEN year IS NULL THEN 'total' WHEN month_num IS NULL THEN 'year' ELSE 'month' END AS level"
    )


def add_year_and_month(lines: DataFrame) -> DataFrame:
    """Add ``year`` and ``month_num`` columns derived from ``order_date``."""
    return lines.withColumns(
        {"year": F.year("order_date"), "month_num": F.month("order_date")}
    )


def headline_measures(star: StarSchema) -> DataFrame:
    """Compute spend, units, freight and distinct orders, customers and suppliers by month, by year and overall.

    A rollup with three distinct counts would expand each line into twelve rows. Instead, each line is pre-aggregated
    twice, at order grain and at supplier-month grain, and only those much smaller results are rolled up.
    """
    period_cols = ["year", "month_num"]
    dim_keys = ["customer_key", "supplier_key"]
    order_grain = [*period_cols, "customer_key", "order_id"]
    supplier_month_grain = [*period_cols, "supplier_key"]
    pre_aggregated = (
        add_year_and_month(star.lines(by_order=True))
        .withColumns({"gross": to_cents("gross_amount"), "net": to_cents("net_amount")})
        .groupingSets(
            [order_grain, supplier_month_grain], *period_cols, *dim_keys, "order_id"
        )
        .agg(
            F.sum("gross").alias("gross"),
            F.sum("net").alias("net"),
            F.sum("quantity").alias("units"),
            to_cents(F.max("freight")).alias("fee"),
            F.lit(1).alias("orders"),
        )
    )
    totals_by_key = pre_aggregated.groupingSets(
        [[*dim_keys, *period_cols], [*dim_keys, "year"], dim_keys],
        *dim_keys,
        *period_cols
    ).agg(
        *(
            F.sum(name).alias(name)
            for name in ("gross", "net", "units", "fee", "orders")
        )
    )

    def order_measure(name: str) -> Column:
        return F.when(F.isnotnull("customer_key"), F.col(name))

    measures = totals_by_key.groupBy(*period_cols).agg(
        sum_cents_as_money(order_measure("gross")).alias("gross_spend"),
        sum_cents_as_money(order_measure("net")).alias("net_spend"),
        F.sum(order_measure("units")).alias("units"),
        F.sum(order_measure("orders")).alias("order_count"),
        F.count("customer_key").alias("customer_count"),
        F.count("supplier_key").alias("supplier_count"),
        ratio(
            sum_cents_as_money(order_measure("net")), F.sum(order_measure("orders"))
        ).alias("avg_order_value"),
        sum_cents_as_money(order_measure("fee")).alias("freight"),
    )
    return measures.select(period_level(), "*")


def spend_cube(star: StarSchema) -> DataFrame:
    """Build a spend cube over category, supplier country and year.

    ``rolled_up`` is a bitmask that distinguishes subtotals from actual nulls: 4 = category, 2 = country, 1 = year.
    Each order belongs to one year, so order counts are additive across years and lines are only cubed over the other
    two dimensions.
    """
    # Unlike grouping sets, a generator preserves the partitioning by order, so per-order aggregation needs no shuffle.
    grouping_sets_expr = """stack(4,
        0, category_name, supplier_country,
        2, category_name, NULL,
        4, NULL, supplier_country,
        6, NULL, NULL
    ) AS (subset, category_name, supplier_country)"""
    group_cols = ["subset", "category_name", "supplier_country"]
    per_order = (
        star.lines("category_name", "supplier_country", by_order=True)
        .groupBy(
            "order_id",
            F.year("order_date").alias("year"),
            "category_name",
            "supplier_country",
        )
        .agg(F.sum(to_cents("net_amount")).alias("net"), F.count("*").alias("lines"))
    )
    # Without an explicit partition count, AQE would coalesce by size, even though each row is about to expand to four.
    per_year = (
        per_order.repartition(
            get_shuffle_partitions(per_order.sparkSession), "order_id", "year"
        )
        .selectExpr("order_id", "year", "net", "lines", grouping_sets_expr)
        .groupBy(*group_cols, "year")
        .agg(
            F.sum("net").alias("net"),
            F.sum("lines").alias("lines"),
            F.count_distinct("order_id").alias("orders"),
        )
    )
    cube = per_year.groupingSets(
        [[*group_cols, "year"], group_cols], *group_cols, "year"
    ).agg(
        sum_cents_as_money("net").alias("net_spend"),
        F.sum("lines").alias("line_count"),
        F.sum("orders").alias("order_count"),
    )
    return cube.selectExpr(
        "subset + int(year IS NULL) AS rolled_up", "* EXCEPT (subset)"
    )
