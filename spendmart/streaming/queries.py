"""Entry points that run a streaming job over all source files in a temporary warehouse and return its output."""

from pyspark.sql import DataFrame, SparkSession

from spendmart.operators.frames import union_all
from spendmart.session import entry_point
from spendmart.sources.tables import Sources
from spendmart.streaming.change_feeds import OpenOrders, ProductUpsert, ReorderAlerts
from spendmart.streaming.matching import OrderLineMatch
from spendmart.streaming.order_lines import (
    CustomerSegments,
    FactLoad,
    WeeklySupplierSpend,
)
from spendmart.warehouse.dimensions import (
    CUSTOMER,
    EMPLOYEE,
    PRODUCT,
    SHIPPER,
    SUPPLIER,
)
from spendmart.warehouse.fact import add_source_ids
from spendmart.warehouse.store import Warehouse


@entry_point
def stream_fact_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the fact table from the order line stream and return it with surrogate keys resolved to source ids."""
    warehouse = Warehouse.temporary(spark)
    fact = FactLoad(
        Sources(spark, source_dir), warehouse, static_lookups=True
    ).catch_up()
    return add_source_ids(
        fact, warehouse, PRODUCT, CUSTOMER, EMPLOYEE, SUPPLIER, SHIPPER
    ).select(
        "line_id",
        "order_line_key",
        "order_id",
        "product_id",
        "customer_id",
        "employee_id",
        "supplier_id",
        "shipper_id",
        "order_date_key",
        "gross_amount",
        "net_amount",
    )


@entry_point
def stream_waiting_fact_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the lines loaded from the order and line streams, plus those waiting for their order or calendar date."""
    job = FactLoad(Sources(spark, source_dir), Warehouse.temporary(spark))
    loaded = add_source_ids(
        job.catch_up(), job.warehouse, PRODUCT, CUSTOMER, EMPLOYEE, SUPPLIER, SHIPPER
    )
    pending = job.waiting().selectExpr(
        "id AS line_id", "'waiting' AS status", "order_id", "product_id"
    )
    return union_all([loaded.selectExpr("*", "'loaded' AS status"), pending]).select(
        "line_id",
        "status",
        "order_line_key",
        "order_id",
        "product_id",
        "customer_id",
        "employee_id",
        "supplier_id",
        "shipper_id",
        "order_date_key",
        "shipped_date_key",
        "gross_amount",
        "net_amount",
        "freight",
    )


@entry_point
def stream_order_line_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join the order and line streams and return the lines received within a week of their order."""
    return OrderLineMatch(
        Sources(spark, source_dir), Warehouse.temporary(spark)
    ).catch_up()


@entry_point
def stream_weekly_supplier_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate weekly spend per supplier from the order line stream, including late-arriving lines."""
    return WeeklySupplierSpend(
        Sources(spark, source_dir), Warehouse.temporary(spark), static_lookups=True
    ).catch_up()


@entry_point
def stream_customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each customer's order count, lifetime spend and value segment from the order line stream."""
    return CustomerSegments(
        Sources(spark, source_dir), Warehouse.temporary(spark), static_lookups=True
    ).catch_up()


@entry_point
def stream_product_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the product dimension after applying its change stream, with each product's last applied change id."""
    warehouse = Warehouse.temporary(spark)
    products = ProductUpsert(Sources(spark, source_dir), warehouse).catch_up()
    return add_source_ids(products, warehouse, SUPPLIER).select(
        "product_id",
        "product_name",
        "category_name",
        "reorder_level",
        "supplier_id",
        "unit_price",
        "discontinued",
        "last_change_id",
    )


@entry_point
def stream_reorder_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the reorder alerts that are still open after processing the product change stream."""
    return ReorderAlerts(
        Sources(spark, source_dir), Warehouse.temporary(spark)
    ).catch_up()


@entry_point
def stream_open_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the orders that are still unshipped after processing the order change stream."""
    return OpenOrders(Sources(spark, source_dir), Warehouse.temporary(spark)).catch_up()
