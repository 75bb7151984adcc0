"""Business rules for inventory, late shipments and customer segmentation."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_active() -> Column:
    """Check whether a product is active, meaning its ``discontinued`` flag is exactly 0."""
    return F.col("discontinued") == 0


def available_units() -> Column:
    """Return units in stock plus units on order; null if ``units_in_stock`` is null."""
    return F.expr("cast(units_in_stock AS bigint) + coalesce(units_on_order, 0)")


def is_low_on_stock() -> Column:
    """Check whether a product is active and at or below its reorder level, treating a null result as false."""
    return F.coalesce(
        is_active() & (available_units() <= F.col("reorder_level")), F.lit(False)
    )


def days_late() -> Column:
    """Return the days from the required date to the shipped date: positive if late, null if either date is null."""
    return F.datediff("shipped_date", "required_date")


@dataclass(frozen=True)
class SegmentRule:
    """Customer segmentation thresholds: minimum lifetime spend for high-value and minimum order count for active."""

    high_value_spend: Decimal = Decimal(10_000)
    active_orders: int = 10

    def label(
        self,
        spend_column: str = "lifetime_spend",
        order_count_column: str = "order_count",
    ) -> Column:
        """One of four labels such as ``High Value – Active``."""
        value_tier = F.when(
            F.col(spend_column) >= self.high_value_spend, "High Value"
        ).otherwise("Low Value")
        frequency_tier = F.when(
            F.col(order_count_column) >= self.active_orders, "Active"
        ).otherwise("Infrequent")
        return F.concat(value_tier, F.lit(" – "), frequency_tier)


STANDARD_SEGMENTS = SegmentRule()
