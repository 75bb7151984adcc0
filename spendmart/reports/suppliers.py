"""Spend and delivery performance per supplier. Each order line is attributed to its product's first listed supplier."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendmart.functions.dates import to_month_index, from_month_index
from spendmart.functions.money import (
    from_cents,
    growth_percent,
    to_cents,
    to_money_or_zero,
    percent,
    ratio,
    total,
)
from spendmart.functions.rules import days_late, is_active
from spendmart.operators.frames import join_aggregate
from spendmart.operators.ordered import (
    group_sum,
    with_global_row_number,
    running_sum,
    with_window_measures,
)
from spendmart.storage.scratch import materialize
from spendmart.warehouse.star import StarSchema


def spend_concentration(star: StarSchema) -> DataFrame:
    """Rank suppliers by descending net spend, with their share and cumulative share of total spend."""
    spend = (
        star.lines()
        .groupBy("supplier_key")
        .agg(
            total("net_amount").alias("total_net_spend"),
            F.count_distinct("order_id").alias("order_count"),
            F.count("*").alias("line_item_count"),
        )
        .join(star.supplier_names, "supplier_key")
    )
    sort_cols = [F.desc("total_net_spend"), "supplier_id"]
    ranked = with_window_measures(
        spend,
        [],
        sort_cols,
        so_far=running_sum("total_net_spend"),
        overall=group_sum("total_net_spend"),
    )
    return ranked.select(
        "supplier_id",
        "supplier",
        "supplier_country",
        "total_net_spend",
        percent("total_net_spend", "overall").alias("pct_of_total_spend"),
        percent("so_far", "overall").alias("cumulative_pct"),
        "order_count",
        "line_item_count",
    ).orderBy(*sort_cols)


def days_to_ship(star: StarSchema) -> DataFrame:
    """Compute average, minimum and maximum days to ship per supplier, for lines shipped within the calendar range."""
    days = F.datediff("shipped_date", "order_date")
    metrics = (
        star.within_calendar(star.lines(), "shipped_date")
        .groupBy("supplier_key")
        .agg(
            F.count("*").alias("total_lines"),
            ratio(F.sum(days), F.count("*"), scale=1).alias("avg_days_to_ship"),
            F.min(days).alias("min_days_to_ship"),
            F.max(days).alias("max_days_to_ship"),
        )
    )
    return _join_supplier_names(metrics, star).orderBy(
        F.desc("avg_days_to_ship"), "supplier_id"
    )


def late_shipment_rate(star: StarSchema) -> DataFrame:
    """Compute late shipment rate and average days late per supplier, for lines with both shipped and required dates."""
    metrics = (
        star.lines()
        .filter(days_late().isNotNull())
        .groupBy("supplier_key")
        .agg(
            F.count("*").alias("rated_lines"),
            _late_line_count().alias("late_lines"),
            _late_percent().alias("late_pct"),
            ratio(
                F.sum(F.greatest(days_late(), F.lit(0))), _late_line_count(), scale=1
            ).alias("avg_days_late"),
        )
    )
    return _join_supplier_names(metrics, star).orderBy(
        F.desc("late_pct"), "supplier_id"
    )


def shipping_performance(star: StarSchema) -> DataFrame:
    """Return days to ship and late shipment rate for every supplier. Metrics are null for those with no shipments."""
    return (
        star.supplier_names.drop("supplier_key")
        .join(days_to_ship(star).drop("supplier"), "supplier_id", "left")
        .join(late_shipment_rate(star).drop("supplier"), "supplier_id", "left")
    )


def scorecard(star: StarSchema) -> DataFrame:
    """Compute spend, customer count, late shipment rate and discount leakage for every supplier.

    Suppliers with no sales are included. Suppliers tied on spend share a rank.
    """
    sales = star.lines().groupBy("supplier_key")
    sales = sales.agg(
        total("net_amount").alias("net_spend"),
        F.count_distinct("customer_key").alias("customer_count"),
        F.max("order_date").alias("last_order_date"),
        _late_percent().alias("late_pct"),
        percent(
            total("gross_amount") - total("net_amount"), total("gross_amount")
        ).alias("leakage_pct"),
    )
    product_counts = (
        star.products.filter(is_active())
        .groupBy("supplier_key")
        .agg(F.count("*").alias("active_products"))
    )
    scorecards = (
        star.supplier_names.join(sales, "supplier_key", "left")
        .join(product_counts, "supplier_key", "left")
        .withColumn("net_spend", to_money_or_zero("net_spend"))
        .fillna({"active_products": 0, "customer_count": 0})
    )
    numbered = with_global_row_number(
        scorecards, [F.desc("net_spend"), "supplier_id"], "place"
    )
    ranks = numbered.groupBy("net_spend").agg(F.min("place").alias("spend_rank"))
    return join_aggregate(numbered, ranks, "net_spend").select(
        "supplier_id",
        "supplier",
        "active_products",
        "net_spend",
        "spend_rank",
        "customer_count",
        "last_order_date",
        "late_pct",
        "leakage_pct",
    )


def rolling_spend(star: StarSchema, months: int = 12) -> DataFrame:
    """Compute gap-filled monthly spend per supplier, with spend and distinct customers over the trailing ``months``.

    To avoid collecting customer sets, each customer emits +1 in a month with an order and -1 when that month leaves
    the window or at their next order month, whichever is first. A running sum then gives the exact distinct count.
    """
    purchases = star.lines().groupBy(
        "supplier_key", "customer_key", to_month_index("order_date").alias("month")
    )
    next_purchase_month = F.lead("month").over(
        Window.partitionBy("supplier_key", "customer_key").orderBy("month")
    )
    monthly_deltas = materialize(
        purchases.agg(F.sum(to_cents("net_amount")).alias("net"))
        .withColumn("expiry", F.least(F.col("month") + months, next_purchase_month))
        .selectExpr(
            "supplier_key",
            "stack(2, month, 1, net, expiry, -1, NULL) AS (month, step, net)",
        )
        .groupBy("supplier_key", "month")
        .agg(F.sum("step").alias("step"), F.sum("net").alias("net"))
    )

    # Fill in missing months by repeating each row up to the next month that has a delta.
    last_month = monthly_deltas.filter("net IS NOT NULL").agg(F.max("month")).scalar()
    supplier_window = Window.partitionBy("supplier_key").orderBy("month")
    gap_filled = (
        monthly_deltas.filter(F.col("month") <= last_month)
        .join(star.suppliers.select("supplier_key", "supplier_id"), "supplier_key")
        .withColumn("trailing_customers", F.sum("step").over(supplier_window))
        .withColumn(
            "until", F.coalesce(F.lead("month").over(supplier_window) - 1, last_month)
        )
        .withColumn("quiet_months", F.explode(F.expr("sequence(0, until - month)")))
        .withColumns(
            {
                "month": F.expr("month + quiet_months"),
                "net": F.expr("if(quiet_months = 0, nvl(net, 0), 0)"),
            }
        )
    )
    return gap_filled.select(
        "supplier_id",
        from_month_index("month").alias("month_start"),
        from_cents("net").alias("net_spend"),
        from_cents(F.sum("net").over(supplier_window.rowsBetween(1 - months, 0))).alias(
            "trailing_net_spend"
        ),
        "trailing_customers",
    )


def price_index(star: StarSchema) -> DataFrame:
    """Compute a Laspeyres price index per supplier and year: prior-year quantities at current-year net prices.

    Only products with positive quantity and spend in both years are included, so changes in volume or assortment
    do not affect the index.
    """
    yearly_sales = star.product_sales(
        total("net_amount").alias("net"),
        F.sum("quantity").alias("units"),
        per=[F.year("order_date").alias("year")],
    )
    prior_sales = F.lag(F.struct("year", "net", "units")).over(
        Window.partitionBy("product_id").orderBy("year")
    )
    return (
        yearly_sales.filter("units > 0 AND net > 0")
        .withColumn("prior", prior_sales)
        .filter("prior.year = year - 1")
        .groupBy("supplier_id", "supplier", "year")
        .agg(
            F.count("*").alias("compared_products"),
            total("prior.net").alias("at_prior_prices"),
            total(ratio(F.expr("net * prior.units"), "units")).alias(
                "at_current_prices"
            ),
        )
        .withColumn(
            "price_change_pct", growth_percent("at_current_prices", "at_prior_prices")
        )
    )


def _late_line_count() -> Column:
    return F.count_if(days_late() > 0)


def _late_percent() -> Column:
    return percent(_late_line_count(), F.count(days_late()))


def _join_supplier_names(metrics: DataFrame, star: StarSchema) -> DataFrame:
    metric_cols = metrics.drop("supplier_key").columns
    return metrics.join(star.supplier_names, "supplier_key").select(
        "supplier_id", "supplier", *metric_cols
    )
