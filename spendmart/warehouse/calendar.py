"""The calendar dimension, generated from the date range of the order history."""

from datetime import date, datetime, time
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmart.functions.dates import date_key, fiscal_quarter, fiscal_year
from spendmart.warehouse.schema import DIM_DATE
from spendmart.warehouse.store import Warehouse


class Span(NamedTuple):
    """Date range of the orders seen so far (see :func:`get_order_date_range`), as ISO dates that a load can persist."""

    first_order: str | None = None
    last_shipment: str | None = None

    @classmethod
    def of(cls, orders: DataFrame) -> "Span":
        return cls(
            *orders.selectExpr(
                "string(date(min(order_date)))", "string(date(max(shipped_date)))"
            ).first()
        )

    def __or__(self, other: "Span") -> "Span":
        """Merge two date ranges, taking the earliest order date and the latest shipped date."""
        start_dates, end_dates = (filter(None, dates) for dates in zip(self, other))
        return Span(min(start_dates, default=None), max(end_dates, default=None))

    @property
    def last_day(self) -> str | None:
        return self.first_order and max(filter(None, self))

    @property
    def last_moment(self) -> datetime | None:
        return self.last_day and datetime.combine(
            date.fromisoformat(self.last_day), time.max
        )

    def holds(self, date_column: str) -> Column:
        """Return whether ``date_column`` falls within the date range. The result is never null."""
        return F.col(date_column).between(*self._ends()).eqNullSafe(True)

    def row(self, spark: SparkSession) -> DataFrame:
        """Return the date range as a single-row DataFrame with the same columns as :func:`get_order_date_range`."""
        return (
            spark.range(1, numPartitions=1)
            .select(*self._ends())
            .toDF("first_day", "last_day")
        )

    def _ends(self) -> list[Column]:
        return [F.lit(day).cast("date") for day in (self.first_order, self.last_day)]


def get_order_date_range(orders: DataFrame) -> DataFrame:
    """Return one row with the earliest order date as ``first_day`` and the latest shipped date as ``last_day``.

    The range always includes its first day. Orders placed after the last shipment don't extend it.
    """
    bounds = orders.selectExpr(
        "date(min(order_date)) AS first_day", "date(max(shipped_date)) AS last_shipment"
    )
    return bounds.selectExpr(
        "first_day", "greatest(first_day, last_shipment) AS last_day"
    )


def build_calendar(date_range: DataFrame) -> DataFrame:
    """Generate one calendar row per day in ``date_range``. Weeks follow ISO 8601; ``day_of_week`` starts on Sunday."""
    return date_range.selectExpr(
        "explode(sequence(first_day, last_day)) AS full_date"
    ).select(
        date_key("full_date").alias("date_key"),
        "full_date",
        F.year("full_date").alias("year"),
        F.quarter("full_date").alias("quarter"),
        F.month("full_date").alias("month_num"),
        F.date_format("full_date", "MMMM").alias("month_name"),
        F.weekofyear("full_date").alias("week_of_year"),
        F.dayofweek("full_date").alias("day_of_week"),
        F.date_format("full_date", "EEEE").alias("day_name"),
        (F.weekday("full_date") >= 5).cast("int").alias("is_weekend"),
        F.lit(None).cast("int").alias("fiscal_year"),
        F.lit(None).cast("int").alias("fiscal_quarter"),
    )


def add_fiscal_periods(calendar: DataFrame, first_month: int) -> DataFrame:
    """Populate the calendar's fiscal columns for a fiscal year that starts in ``first_month``."""
    year = fiscal_year("full_date", first_month)
    quarter = fiscal_quarter("full_date", first_month)
    return calendar.withColumns({"fiscal_year": year, "fiscal_quarter": quarter})


def get_stored_date_range(warehouse: Warehouse) -> Span:
    """Return the date range of all orders that the stored calendar has been extended to cover."""
    return Span(*warehouse.table(DIM_DATE).marks.get("span", ()))


def extend_calendar(warehouse: Warehouse, date_range: Span, **marks) -> None:
    """Append the dates in ``date_range`` that are missing from the calendar. Rows are never updated or deleted."""
    table = warehouse.table(DIM_DATE)
    missing = build_calendar(date_range.row(warehouse.spark)).join(
        table.read().select("date_key"), "date_key", "left_anti"
    )
    table.append(missing, span=get_stored_date_range(warehouse) | date_range, **marks)


def extend_calendar_for_orders(warehouse: Warehouse, order_date_range: Span) -> Span:
    """Extend the calendar for new orders without rescanning earlier ones, and return its date range."""
    stored_range = get_stored_date_range(warehouse)
    if stored_range | order_date_range != stored_range:
        extend_calendar(warehouse, stored_range | order_date_range)
    return stored_range | order_date_range
