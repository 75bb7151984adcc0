"""Spend per product category over time. Category names are matched exactly, and null is treated as its own category."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendmart.functions.money import (
    growth_percent,
    positive_or_null,
    to_money,
    to_money_or_zero,
    percent,
    ratio,
    total,
)
from spendmart.operators.ordered import (
    group_sum,
    row_number,
    running_sum,
    with_window_measures,
)
from spendmart.operators.quantiles import quantile_from_cumulative
from spendmart.storage.scratch import materialize
from spendmart.warehouse.calendar import add_fiscal_periods
from spendmart.warehouse.star import StarSchema

_CATEGORY_YEAR_KEYS = ["category_name", "year"]


def quarterly_spend(star: StarSchema) -> DataFrame:
    """Return spend and units per category and quarter, with growth over the category's previous quarter with orders."""
    quarterly_totals = (
        star.lines("category_name")
        .groupBy(
            "category_name",
            F.year("order_date").alias("year"),
            F.quarter("order_date").alias("quarter"),
        )
        .agg(
            total("net_amount").alias("net_spend"),
            F.sum("quantity").alias("units_ordered"),
        )
    )
    prior_spend = F.lag("net_spend").over(
        Window.partitionBy("category_name").orderBy("year", "quarter")
    )
    return (
        quarterly_totals.withColumn("period", F.expr("year || '-Q' || quarter"))
        .select(
            *_CATEGORY_YEAR_KEYS,
            "quarter",
            "period",
            "net_spend",
            "units_ordered",
            prior_spend.alias("prior_quarter_spend")
        )
        .withColumn(
            "qoq_growth_pct", growth_percent("net_spend", "prior_quarter_spend")
        )
        .orderBy("category_name", "year", "quarter")
    )


def fiscal_spend(star: StarSchema, first_month: int = 7) -> DataFrame:
    """Return spend per category and fiscal quarter, with fiscal year-to-date spend and year-over-year growth."""
    grouped_by_day = star.lines("category_name").groupBy(
        "category_name", F.col("order_date").alias("full_date")
    )
    quarterly_totals = (
        grouped_by_day.agg(total("net_amount").alias("net"))
        .join(add_fiscal_periods(star.calendar, first_month), "full_date")
        .groupBy("category_name", "fiscal_year", "fiscal_quarter")
        .agg(total("net").alias("net_spend"))
    )
    ytd_window = Window.partitionBy("category_name", "fiscal_year").orderBy(
        "fiscal_quarter"
    )
    category_window = Window.partitionBy("category_name").orderBy(
        F.expr("fiscal_year * 4 + fiscal_quarter")
    )
    return quarterly_totals.select(
        "*",
        to_money(F.sum("net_spend").over(ytd_window)).alias("fiscal_ytd_spend"),
        F.max("net_spend")
        .over(category_window.rangeBetween(-4, -4))
        .alias("same_quarter_last_year"),
    ).withColumn(
        "yoy_growth_pct", growth_percent("net_spend", "same_quarter_last_year")
    )


def compute_seasonality_index(star: StarSchema) -> DataFrame:
    """Return twelve rows per category with each month's spend across all years, indexed so an average month is 1."""
    monthly_totals = (
        star.lines("category_name")
        .groupBy("category_name", F.month("order_date").alias("month_num"))
        .agg(
            total("net_amount").alias("net"),
            F.sum("quantity").alias("units"),
            F.count_distinct(F.year("order_date")).alias("years"),
        )
    )
    by_month = F.expr(
        "map_from_entries(collect_list(struct(month_num, struct(net, units, years)))) AS by_month"
    )
    all_months = (
        monthly_totals.groupBy("category_name")
        .agg(by_month, total("net").alias("whole_year"))
        .withColumn("month_num", F.explode(F.expr("sequence(1, 12)")))
        .withColumn("sold", F.expr("by_month[month_num]"))
        .withColumn("net_spend", to_money_or_zero("sold.net"))
    )
    spend_rank_window = Window.partitionBy("category_name").orderBy(
        F.desc("net_spend"), "month_num"
    )
    return all_months.select(
        "category_name",
        "month_num",
        "net_spend",
        F.expr("coalesce(sold.units, 0) AS units"),
        F.expr("coalesce(sold.years, 0) AS years_with_orders"),
        ratio(F.col("net_spend") * 12, positive_or_null("whole_year"), scale=4).alias(
            "seasonal_index"
        ),
        (F.row_number().over(spend_rank_window) == 1).alias("is_peak"),
    )


def compute_supplier_concentration(star: StarSchema) -> DataFrame:
    """Compute supplier concentration per category and year, counting only suppliers with positive spend.

    ``hhi`` is the Herfindahl-Hirschman index: the sum of the squared percentage shares, 10000 for a sole supplier.
    """
    ranked = with_window_measures(
        _aggregate_supplier_spend(star).filter("net_spend > 0"),
        _CATEGORY_YEAR_KEYS,
        [F.desc("net_spend"), "supplier_id"],
        place=row_number(),
        so_far=running_sum("net_spend"),
        overall=group_sum("net_spend"),
    )
    return ranked.groupBy(*_CATEGORY_YEAR_KEYS).agg(
        F.count("*").alias("supplier_count"),
        total("net_spend").alias("net_spend"),
        percent(F.max("net_spend"), F.sum("net_spend")).alias("top_share_pct"),
        F.expr("sum(pow(100 * (double(net_spend) / double(overall)), 2)) AS hhi"),
        quantile_from_cumulative("place", Fraction(80, 100), "so_far", "overall").alias(
            "suppliers_for_80_pct"
        ),
    )


def top_suppliers(star: StarSchema, places: int = 3) -> DataFrame:
    """Return the top ``places`` suppliers per category and year, with their prior-year rank among all suppliers."""
    ranked = with_window_measures(
        _aggregate_supplier_spend(star),
        _CATEGORY_YEAR_KEYS,
        [F.desc("net_spend"), "supplier_id"],
        place=row_number(),
    )
    # Use a struct as the join key so that null categories match.
    prior_year_ranks = ranked.selectExpr(
        "struct(category_name, year + 1 AS year, supplier_id) AS entry",
        "place AS prior_year_rank",
    )
    return (
        ranked.filter(F.col("place") <= places)
        .withColumns(
            {
                "entry": F.struct(*_CATEGORY_YEAR_KEYS, "supplier_id"),
                "spend_rank": F.col("place").cast("int"),
            }
        )
        .join(star.supplier_names, "supplier_id")
        .join(prior_year_ranks, "entry", "left")
        .select(
            *_CATEGORY_YEAR_KEYS,
            "spend_rank",
            "supplier_id",
            "supplier",
            "net_spend",
            "prior_year_rank"
        )
    )


def price_volume_bridge(star: StarSchema) -> DataFrame:
    """Decompose each category's year-over-year change in spend into additive volume, price and assortment effects.

    For products sold in both years, the volume effect is the change in quantity at last year's price, and the price
    effect is the remainder. The assortment effect is the total change for all other products.
    """
    yearly_sales = star.product_sales(
        total("net_amount").alias("net"),
        F.sum("quantity").alias("units"),
        per=[F.year("order_date").alias("year")],
    )
    current_and_prior_expr = """stack(2, year, net, units, NULL, NULL, year + 1, NULL, NULL, net, units)
        AS (year, net, units, prior_net, prior_units)"""
    products = (
        yearly_sales.filter("year IS NOT NULL")
        .selectExpr("product_key", "category_name", current_and_prior_expr)
        .groupBy("product_key", *_CATEGORY_YEAR_KEYS)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("net", "units", "prior_net", "prior_units")
            )
        )
    )
    sold_in_both_years = F.expr("coalesce(units > 0 AND prior_units > 0, false)")
    spend_change = F.expr("coalesce(net, 0) - coalesce(prior_net, 0)")
    products = products.withColumn(
        "volume", ratio(F.expr("prior_net * (units - prior_units)"), "prior_units")
    )
    bridge = products.groupBy(*_CATEGORY_YEAR_KEYS).agg(
        to_money(F.sum("net")).alias("net_spend"),
        total("prior_net").alias("prior_spend"),
        total(F.when(sold_in_both_years, F.col("volume"))).alias("volume_effect"),
        total(F.when(sold_in_both_years, spend_change - F.col("volume"))).alias(
            "price_effect"
        ),
        total(F.when(~sold_in_both_years, spend_change)).alias("assortment_effect"),
    )
    return bridge.filter("net_spend IS NOT NULL")


def _aggregate_supplier_spend(star: StarSchema) -> DataFrame:
    lines = star.lines("category_name", "supplier_id").withColumn(
        "year", F.year("order_date")
    )
    return materialize(
        lines.groupBy(*_CATEGORY_YEAR_KEYS, "supplier_id").agg(
            total("net_amount").alias("net_spend")
        )
    )
