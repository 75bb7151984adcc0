"""Order, freight and shipper reports. These read source tables, so they cover orders excluded from the star schema."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendmart.functions.money import (
    gross_amount,
    positive_or_null,
    to_money,
    to_money_or_zero,
    net_amount,
    percent,
    ratio,
    total,
)
from spendmart.functions.rules import days_late
from spendmart.operators.ordered import (
    group_sum,
    find_hot_groups,
    row_number,
    running_sum,
    with_window_measures,
)
from spendmart.operators.quantiles import quantile_from_cumulative


def get_priced_lines(order_details: DataFrame) -> DataFrame:
    """Add ``net_amount`` and drop the order lines where it or ``order_id`` is null."""
    return order_details.withColumn("net_amount", net_amount()).filter(
        "order_id IS NOT NULL AND net_amount IS NOT NULL"
    )


def compute_order_totals(orders: DataFrame, order_details: DataFrame) -> DataFrame:
    """Return one row per order with its line totals, counting freight once per order."""
    line_totals = get_priced_lines(order_details).groupBy("order_id")
    line_totals = line_totals.agg(
        F.count("*").alias("lines"),
        F.count_distinct("product_id").alias("products"),
        total(gross_amount()).alias("gross"),
        total("net_amount").alias("net"),
    )
    orders_with_totals = orders.withColumnRenamed("id", "order_id").join(
        line_totals, "order_id", "left"
    )
    return (
        orders_with_totals.select(
            "order_id",
            "customer_id",
            F.to_date("order_date").alias("order_date"),
            F.expr("coalesce(lines, 0) AS line_count"),
            F.expr("coalesce(products, 0) AS product_count"),
            to_money_or_zero("gross").alias("gross_amount"),
            to_money_or_zero("net").alias("net_amount"),
            to_money_or_zero("shipping_fee").alias("freight"),
        )
        .withColumn("total_amount", to_money(F.expr("net_amount + freight")))
        .withColumn("freight_pct", percent("freight", positive_or_null("net_amount")))
    )


def allocate_freight(orders: DataFrame, order_details: DataFrame) -> DataFrame:
    """Allocate each order's shipping fee to its lines pro rata by net amount, or evenly if no amount is positive.

    Rounding is applied to the cumulative share rather than per line, so the allocations sum exactly to the fee.
    """
    lines = get_priced_lines(order_details).selectExpr(
        "id AS line_id", "order_id", "net_amount"
    )
    weighted_lines = with_window_measures(
        lines.withColumn("weight", F.greatest("net_amount", F.lit(0))),
        ["order_id"],
        ["line_id"],
        find_hot_groups(order_details, ["order_id"]),
        weight_so_far=running_sum("weight"),
        order_weight=group_sum("weight"),
        lines_so_far=row_number(),
        order_lines=group_sum(F.lit(1)),
    )
    fees = orders.filter("shipping_fee IS NOT NULL").selectExpr(
        "id AS order_id", "shipping_fee"
    )
    weight = F.expr("if(order_weight = 0, 1, weight)")
    cum_weight = to_money(F.expr("if(order_weight = 0, lines_so_far, weight_so_far)"))
    total_weight = F.expr("if(order_weight = 0, order_lines, order_weight)")
    fee = F.col("shipping_fee")
    return (
        weighted_lines.join(fees, "order_id")
        .withColumn(
            "allocated_freight",
            to_money(
                ratio(fee * cum_weight, total_weight)
                - ratio(fee * (cum_weight - weight), total_weight)
            ),
        )
        .select("line_id", "order_id", "net_amount", "allocated_freight")
        .withColumn("landed_amount", to_money(F.expr("net_amount + allocated_freight")))
    )


def compute_shipper_performance(orders: DataFrame, shippers: DataFrame) -> DataFrame:
    """Compute order count, freight, days to ship and late orders per shipper and year.

    Null and unknown shippers are grouped together. Percentiles are exact: they are computed from a histogram of days
    to ship, whose size is bounded by the date range.
    """
    shipper_lookup = shippers.selectExpr(
        "id AS shipper_id", "id AS known_id", "company AS shipper"
    )
    days = F.datediff("shipped_date", "order_date")
    group_cols = ["shipper_id", "year", "shipper"]
    histogram = (
        orders.filter("order_date IS NOT NULL")
        .join(shipper_lookup, "shipper_id", "left")
        .withColumns(
            {
                "shipper_id": F.col("known_id"),
                "year": F.year("order_date"),
                "days": F.when(days >= 0, days),
            }
        )
        .groupBy(*group_cols, "days")
        .agg(
            F.count("*").alias("orders"),
            F.sum("shipping_fee").alias("fees"),
            F.count("days").alias("shipped"),
            F.count_if(F.isnotnull("days") & (days_late() > 0)).alias("late"),
        )
    )
    shipper_year_window = Window.partitionBy(*group_cols)
    return (
        histogram.withColumn(
            "so_far", F.sum("shipped").over(shipper_year_window.orderBy("days"))
        )
        .withColumn("overall", F.sum("shipped").over(shipper_year_window))
        .groupBy(*group_cols)
        .agg(
            F.sum("orders").alias("order_count"),
            total("fees").alias("freight"),
            F.sum("shipped").alias("shipped_orders"),
            quantile_from_cumulative("days", Fraction(1, 2), "so_far", "overall").alias(
                "median_days"
            ),
            quantile_from_cumulative(
                "days", Fraction(9, 10), "so_far", "overall"
            ).alias("p90_days"),
            F.sum("late").alias("late_orders"),
        )
    )


def compute_daily_backlog(orders: DataFrame, order_details: DataFrame) -> DataFrame:
    """Compute open orders, their net value and overdue orders for each day from the first order date to the last.

    To avoid exploding an order into one row per open day, each order emits a positive delta when it opens or becomes
    overdue and a negative delta when it ships. Running sums of the daily deltas give the backlog.
    """
    totals = (
        get_priced_lines(order_details)
        .groupBy(F.col("order_id").alias("id"))
        .agg(total("net_amount").alias("net"))
    )
    order_dates = orders.filter("order_date IS NOT NULL").selectExpr(
        "id",
        "date(order_date) AS placed",
        "date(shipped_date) AS shipped",
        "if(required_date < date(order_date), date(order_date), required_date + 1) AS overdue_from",
    )
    deltas_expr = """stack(3,
        placed, 1, opens, 0, opens * net,
        overdue_from, 0, 0, overruns, NULL,
        shipped, 0, -opens, -overruns, -opens * net
    ) AS (full_date, placed, open, overdue, net)"""
    daily_deltas = (
        order_dates.join(totals, "id", "left")
        .withColumn("opens", F.expr("int(shipped IS NULL OR shipped > placed)"))
        .withColumn(
            "overruns",
            F.expr(
                "int(overdue_from IS NOT NULL AND (shipped IS NULL OR shipped > overdue_from))"
            ),
        )
        .selectExpr(deltas_expr)
        .groupBy("full_date")
        .agg(
            *(F.sum(name).alias(name) for name in ("placed", "open", "overdue")),
            total("net").alias("net")
        )
    )
    filled_deltas = (
        order_dates.selectExpr("sequence(min(placed), max(placed)) AS days")
        .selectExpr("explode(days) AS full_date")
        .join(daily_deltas, "full_date", "left")
        .withColumn("net", to_money_or_zero("net"))
        .fillna({"placed": 0, "open": 0, "overdue": 0})
    )
    measures = {
        "open_orders": running_sum("open"),
        "overdue_orders": running_sum("overdue"),
        "value": running_sum("net"),
    }
    return with_window_measures(filled_deltas, [], ["full_date"], **measures).select(
        "full_date",
        F.col("placed").alias("orders_placed"),
        "open_orders",
        "overdue_orders",
        to_money("value").alias("open_net"),
    )
