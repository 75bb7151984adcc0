"""Inventory reports on reorder levels and demand. These read source products, as the star schema has no stock data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmart.functions.money import positive_or_null, ratio
from spendmart.functions.rules import available_units, is_active, is_low_on_stock
from spendmart.operators.changes import deduplicate_images
from spendmart.operators.frames import join_aggregate
from spendmart.operators.ordered import (
    lead_value,
    find_hot_groups,
    row_number,
    running_sum,
    with_window_measures,
)
from spendmart.warehouse.dimensions import join_first_supplier
from spendmart.warehouse.star import StarSchema


def find_low_stock_products(source_products: DataFrame, star: StarSchema) -> DataFrame:
    """Find active products whose stock plus units on order is at or below reorder level, with a count per supplier."""
    low_stock = join_first_supplier(
        source_products.filter(is_low_on_stock()), star.supplier_names
    )
    supplier_counts = low_stock.groupBy("supplier_id").agg(
        F.count("*").alias("supplier_products_at_risk")
    )
    return join_aggregate(low_stock, supplier_counts, "supplier_id").select(
        F.col("id").alias("product_id"),
        "supplier_id",
        "supplier",
        "product_name",
        F.col("category").alias("category_name"),
        "reorder_level",
        available_units().alias("available_units"),
        (F.col("reorder_level") - available_units()).alias("shortfall"),
        "supplier_products_at_risk",
    )


def compute_days_of_cover(
    current_products: DataFrame,
    orders: DataFrame,
    order_details: DataFrame,
    days: int = 90,
) -> DataFrame:
    """Compute days of stock cover per active product, based on demand in the ``days`` up to the latest order date."""
    order_date = F.to_date("order_date")
    recent_orders = orders.filter(
        order_date > F.date_sub(orders.agg(F.max(order_date)).scalar(), days)
    )
    demand = (
        order_details.join(
            recent_orders.selectExpr("id AS order_id"), "order_id", "left_semi"
        )
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units"))
    )
    stock = F.expr("if(units_in_stock < 0, 0L, units_in_stock)")
    return (
        current_products.filter(is_active())
        .withColumnRenamed("id", "product_id")
        .join(demand, "product_id", "left")
        .select(
            "product_id",
            "units_in_stock",
            "reorder_level",
            F.coalesce("units", F.lit(0)).alias(f"units_last_{days}_days"),
            ratio(stock * days, positive_or_null("units"), scale=1).alias(
                "days_of_cover"
            ),
        )
    )


def find_low_stock_periods(product_images: DataFrame) -> DataFrame:
    """Find each run of consecutive row images in which a product was at or below its reorder level.

    ``started_at`` is null if the period began before the change log, and ``ended_at`` is null if it is ongoing.
    """
    partition_cols = ["id"]
    hot_groups = find_hot_groups(product_images, partition_cols)
    stock = product_images.select(
        "id",
        "changed_at",
        "change_id",
        "units_in_stock",
        is_low_on_stock().alias("is_low"),
    )
    # Gaps and islands: rows in the same low-stock period share the same running count of non-low rows.
    with_run_ids = with_window_measures(
        deduplicate_images(stock),
        partition_cols,
        ["changed_at"],
        hot_groups,
        run=running_sum(F.expr("int(NOT is_low)")),
        next_at=lead_value("changed_at"),
    )
    periods = with_run_ids.filter("is_low").groupBy("id", "run")
    periods = periods.agg(
        F.expr(
            "if(every(changed_at IS NOT NULL), min(changed_at), NULL) AS started_at"
        ),
        F.expr("if(every(next_at IS NOT NULL), max(next_at), NULL) AS ended_at"),
        F.count("*").alias("image_count"),
        F.min("units_in_stock").alias("lowest_stock"),
    )
    return with_window_measures(
        periods, partition_cols, ["run"], hot_groups, spell_no=row_number()
    ).selectExpr(
        "id AS product_id",
        "int(spell_no) AS spell_no",
        "started_at",
        "ended_at",
        "image_count",
        "lowest_stock",
    )
