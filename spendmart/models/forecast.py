"""Forecast a year's monthly spend per category from prior years."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendmart.functions.money import total
from spendmart.operators.frames import union_all
from spendmart.reports.summaries import add_year_and_month
from spendmart.storage.scratch import materialize
from spendmart.warehouse.star import StarSchema


def forecast_monthly_spend(star: StarSchema, year: int) -> DataFrame:
    """Return forecast, actual and prior-year net spend per month of ``year`` for each category with earlier orders.

    The forecast is the expected line count times the expected line value. The count is averaged over the same month
    of all prior years to capture seasonality. The value is the median over all prior months, which is robust to
    outliers such as mistyped prices. Both are first adjusted for overall business growth.
    """
    monthly = add_year_and_month(star.lines("category_name")).groupBy(
        "category_name", "year", "month_num"
    )
    # After this aggregation there is one row per category and month, so group sizes are bounded by the calendar.
    monthly = materialize(
        monthly.agg(F.count("*").alias("lines"), total("net_amount").alias("net"))
    )
    history = monthly.filter(F.col("year") < year)
    monthly_totals = history.groupBy("year", "month_num").agg(
        F.sum("lines").alias("lines"), F.sum("net").alias("net")
    )
    line_growth, value_growth = _estimate_yearly_growth(monthly_totals)

    years_ago = year - F.col("year")
    adjusted_value = (
        F.col("net").cast("double")
        / F.col("lines")
        * F.pow(F.lit(value_growth), years_ago)
    )
    expected_value = history.groupBy("category_name").agg(
        F.median(adjusted_value).alias("line_value")
    )
    forecast_inputs = [
        expected_value.withColumn("month_num", F.explode(F.expr("sequence(1, 12)"))),
        monthly.withColumn(
            "grown_lines",
            F.when(
                years_ago > 0, F.col("lines") * F.pow(F.lit(line_growth), years_ago)
            ),
        ),
    ]
    year_counts = monthly_totals.groupBy("month_num").agg(F.count("*").alias("years"))
    return (
        union_all(forecast_inputs)
        .groupBy("category_name", "month_num")
        .agg(
            _sum_net_for_year(year).alias("actual_net"),
            _sum_net_for_year(year - 1).alias("last_year_net"),
            # Sum as decimals so that the result doesn't depend on row order.
            F.sum(F.col("grown_lines").cast("decimal(28,6)")).alias("grown_lines"),
            F.max("line_value").alias("line_value"),
        )
        .filter("line_value IS NOT NULL")
        .join(year_counts, "month_num", "left")
        .select(
            "category_name",
            F.make_date(F.lit(year), "month_num", F.lit(1)).alias("month_start"),
            "actual_net",
            "last_year_net",
            F.expr(
                "round(coalesce(line_value * grown_lines / years, 0), 2) AS forecast_net"
            ),
        )
    )


def _estimate_yearly_growth(monthly_totals: DataFrame) -> tuple[float, float]:
    """Estimate yearly growth factors for line count and line value, defaulting to 1 if no month appears in two years.

    The factors come from log-linear regression slopes. Years are centred per calendar month to remove seasonality.
    """
    centred = monthly_totals.withColumn(
        "year", F.col("year") - F.avg("year").over(Window.partitionBy("month_num"))
    )
    growth_exprs = (
        f"round(exp(coalesce(regr_slope(ln({metric}), year), 0)), 6)"
        for metric in ("lines", "net / lines")
    )
    return tuple(centred.selectExpr(*growth_exprs).first())


def _sum_net_for_year(year: int) -> Column:
    return total(F.when(F.col("year") == year, F.col("net")))
