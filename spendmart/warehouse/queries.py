"""Entry points that run each load end to end from a source directory into a temporary warehouse and return the result."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmart.operators.changes import build_current_snapshot, get_latest_images
from spendmart.sources.sizing import sized_entry_point
from spendmart.sources.tables import Sources
from spendmart.warehouse.build import build_temporary_warehouse, load_dimensions
from spendmart.warehouse.calendar import Span, extend_calendar
from spendmart.warehouse.dimensions import (
    CUSTOMER,
    EMPLOYEE,
    PRODUCT,
    SHIPPER,
    SUPPLIER,
    Dimension,
    load_dimension,
)
from spendmart.warehouse.fact import add_source_ids
from spendmart.warehouse.incremental import load_batch
from spendmart.warehouse.keys import (
    extend_key_map,
    key_map_spec,
    number_lines_by_arrival,
)
from spendmart.warehouse.schema import DIM_DATE, FACT_ORDER_LINES
from spendmart.warehouse.store import Warehouse

# Timestamps of the initial extract and the change logs, and the cutoffs that split the source into batches.
LOAD_TIMES = (datetime(2025, 1, 1), datetime(2025, 2, 1))
BATCH_CUTOFFS = (datetime(2024, 1, 1), datetime(2024, 7, 1))


@sized_entry_point
def load_dim_supplier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the supplier dimension after its initial load."""
    return _dimension_after_initial_load(Sources(spark, source_dir), SUPPLIER)


@sized_entry_point
def load_dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the product dimension after its initial load, limited to products whose first listed supplier exists."""
    return _dimension_after_initial_load(Sources(spark, source_dir), PRODUCT)


@sized_entry_point
def load_dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the customer dimension after its initial load."""
    return _dimension_after_initial_load(Sources(spark, source_dir), CUSTOMER)


@sized_entry_point
def load_dim_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the employee dimension after its initial load."""
    return _dimension_after_initial_load(Sources(spark, source_dir), EMPLOYEE)


@sized_entry_point
def load_dim_shipper(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the shipper dimension after its initial load."""
    return _dimension_after_initial_load(Sources(spark, source_dir), SHIPPER)


@sized_entry_point
def load_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the date dimension from the first order date through the last shipped date."""
    warehouse = Warehouse.temporary(spark)
    extend_calendar(warehouse, Span.of(Sources(spark, source_dir).orders))
    return warehouse.read(DIM_DATE)


@sized_entry_point
def load_fact_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the fact table after a full load, with its surrogate keys mapped back to source ids."""
    warehouse = build_temporary_warehouse(Sources(spark, source_dir))
    fact = add_source_ids(
        warehouse.read(FACT_ORDER_LINES),
        warehouse,
        PRODUCT,
        CUSTOMER,
        EMPLOYEE,
        SUPPLIER,
        SHIPPER,
    )
    return fact.select(
        "line_id",
        "order_line_key",
        "order_id",
        "product_id",
        "customer_id",
        "employee_id",
        "supplier_id",
        "shipper_id",
        "order_date_key",
        "required_date_key",
        "shipped_date_key",
        "order_id_dd",
        "unit_price",
        "quantity",
        "discount",
        "gross_amount",
        "net_amount",
        "freight",
    )


@sized_entry_point
def upsert_dim_supplier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the supplier dimension after upserting new suppliers, names, contacts and countries from the change log."""
    return _dimension_after_refresh(Sources(spark, source_dir), SUPPLIER)


@sized_entry_point
def upsert_dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the product dimension after upserting new products, prices and discontinued flags from the change log."""
    unpopulated_cols = (
        "category_id",
        "category_description",
        "units_in_stock",
        "units_on_order",
    )
    return _dimension_after_refresh(Sources(spark, source_dir), PRODUCT).drop(
        *unpopulated_cols
    )


@sized_entry_point
def upsert_dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the customer dimension after upserting new customers and names from the change log."""
    return _dimension_after_refresh(Sources(spark, source_dir), CUSTOMER)


@sized_entry_point
def upsert_dim_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the employee dimension after upserting new employees, names and titles from the change log."""
    return _dimension_after_refresh(Sources(spark, source_dir), EMPLOYEE).drop(
        "title_of_courtesy", "hire_date", "reports_to_id"
    )


@sized_entry_point
def upsert_dim_shipper(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the shipper dimension after upserting new shippers and names from the change log."""
    return _dimension_after_refresh(Sources(spark, source_dir), SHIPPER)


@sized_entry_point
def extend_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the initial date dimension extended to cover the changed orders, with the load that added each date."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    extend_calendar(warehouse, Span.of(sources.orders))
    initial_dates = warehouse.read(DIM_DATE).selectExpr(
        "date_key", "1 AS added_by_load"
    )
    extend_calendar(
        warehouse,
        Span.of(build_current_snapshot(sources.orders, sources.order_changes)),
    )
    all_dates = warehouse.read(DIM_DATE).select(
        "date_key", "full_date", "year", "quarter", "week_of_year", "day_of_week"
    )
    return all_dates.join(initial_dates, "date_key", "left").fillna(
        {"added_by_load": 2}
    )


@sized_entry_point
def incremental_fact_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the fact table after three incremental batches, with each line's load batch and whether it was buffered."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    load_dimensions(sources, warehouse)
    for cutoff in (*BATCH_CUTOFFS, None):
        load_batch(sources, warehouse, cutoff)
    return warehouse.read(FACT_ORDER_LINES).select(
        "line_id",
        "order_line_key",
        "order_id",
        "order_date_key",
        "net_amount",
        "loaded_in_batch",
        F.expr("arrived_in_batch < loaded_in_batch AS waited"),
    )


@sized_entry_point
def assign_dimension_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign consecutive customer keys in two loads: the initial extract, then ids found only in the change log."""
    sources = Sources(spark, source_dir)
    key_map = Warehouse.temporary(spark).table(key_map_spec("customer"))
    extend_key_map(key_map, sources.customers)
    extend_key_map(key_map, sources.customer_changes)
    return key_map.read().withColumnsRenamed({"id": CUSTOMER.id, "key": CUSTOMER.key})


@sized_entry_point
def assign_order_line_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign consecutive keys to all order lines by arrival time."""
    return number_lines_by_arrival(Sources(spark, source_dir).order_details)


def _dimension_after_initial_load(sources: Sources, dimension: Dimension) -> DataFrame:
    return _read_dimension(_run_initial_load(sources, dimension), dimension).drop(
        "created_at", "updated_at"
    )


def _dimension_after_refresh(sources: Sources, dimension: Dimension) -> DataFrame:
    warehouse = _run_initial_load(sources, dimension)
    load_dimension(
        warehouse,
        dimension,
        get_latest_images(sources.table(dimension.change_log)),
        LOAD_TIMES[1],
    )
    return _read_dimension(warehouse, dimension)


def _run_initial_load(sources: Sources, dimension: Dimension) -> Warehouse:
    warehouse = (
        _run_initial_load(sources, SUPPLIER)
        if dimension is PRODUCT
        else Warehouse.temporary(sources.spark)
    )
    load_dimension(
        warehouse, dimension, sources.table(dimension.extract), LOAD_TIMES[0]
    )
    return warehouse


def _read_dimension(warehouse: Warehouse, dimension: Dimension) -> DataFrame:
    """Read a dimension with its source id as the first column. For products, replace the supplier key with its id."""
    df = warehouse.read(dimension.table)
    attributes = [
        name for name in df.columns if name not in (dimension.id, dimension.key)
    ]
    if dimension is PRODUCT:
        df = add_source_ids(df, warehouse, SUPPLIER)
        attributes[attributes.index(SUPPLIER.key)] = SUPPLIER.id
    return df.select(dimension.id, dimension.key, *attributes)
