"""The five dimensions that mirror a source table, loaded as type 1 slowly changing dimensions (SCD)."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmart.functions.dates import timestamp_ntz_literal
from spendmart.functions.text import FULL_NAME, first_supplier_id
from spendmart.session import run_concurrently
from spendmart.sources.tables import Sources
from spendmart.storage.table import TableSpec
from spendmart.warehouse.keys import assign_surrogate_keys
from spendmart.warehouse.schema import (
    DIM_CUSTOMER,
    DIM_EMPLOYEE,
    DIM_PRODUCT,
    DIM_SHIPPER,
    DIM_SUPPLIER,
)
from spendmart.warehouse.store import Warehouse


@dataclass(frozen=True)
class Dimension:
    """Source-to-target mapping for a dimension table.

    ``attributes`` maps each column to its source expression; unmapped columns stay null. Later loads overwrite only
    the ``refreshed`` columns of existing rows.
    """

    entity: str
    table: TableSpec
    attributes: Mapping[str, str]
    refreshed: Sequence[str]

    @property
    def id(self) -> str:
        return f"{self.entity}_id"

    @property
    def key(self) -> str:
        return f"{self.entity}_key"

    @property
    def extract(self) -> str:
        return f"src_{self.entity}s"

    @property
    def change_log(self) -> str:
        return f"src_{self.entity}_changes"

    def conform(self, source_rows: DataFrame, *extra_columns: str) -> DataFrame:
        """Map ``source_rows`` to the dimension's id and attribute columns, followed by ``extra_columns``."""
        managed_columns = {self.key, self.id, "created_at", "updated_at"}
        attribute_exprs = (
            f"cast({self.attributes.get(field.name, 'NULL')} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self.table.schema
            if field.name not in managed_columns
        )
        return source_rows.selectExpr(
            f"id AS {self.id}", *attribute_exprs, *extra_columns
        )


_COMPANY_ATTRIBUTES = {
    "company_name": "company",
    "contact_name": FULL_NAME,
    "contact_title": "job_title",
    "country": "country_region",
    "region": "state_province",
    "city": "city",
    "phone": "business_phone",
    "fax": "fax_number",
}

SUPPLIER = Dimension(
    "supplier",
    DIM_SUPPLIER,
    _COMPANY_ATTRIBUTES | {"home_page": "web_page"},
    refreshed=("company_name", "contact_name", "contact_title", "country"),
)

PRODUCT = Dimension(
    "product",
    DIM_PRODUCT,
    {
        "product_name": "product_name",
        "category_name": "category",
        "quantity_per_unit": "quantity_per_unit",
        "unit_price": "list_price",
        "reorder_level": "reorder_level",
        "discontinued": "discontinued",
        "supplier_key": "supplier_key",
    },
    refreshed=("unit_price", "discontinued"),
)

CUSTOMER = Dimension(
    "customer",
    DIM_CUSTOMER,
    _COMPANY_ATTRIBUTES | {"postal_code": "zip_postal_code"},
    refreshed=("company_name", "contact_name"),
)

EMPLOYEE = Dimension(
    "employee",
    DIM_EMPLOYEE,
    {
        "full_name": FULL_NAME,
        "title": "job_title",
        "city": "city",
        "country": "country_region",
    },
    refreshed=("full_name", "title"),
)

SHIPPER = Dimension(
    "shipper",
    DIM_SHIPPER,
    {"company_name": "company", "phone": "business_phone"},
    refreshed=("company_name",),
)


def join_first_supplier(
    products: DataFrame, suppliers: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join source products to their first listed supplier on ``supplier_id``. Other listed suppliers are ignored."""
    return products.withColumn("supplier_id", first_supplier_id()).join(
        suppliers, "supplier_id", how
    )


def join_supplier_key(products: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add the first supplier's surrogate key, dropping products whose first supplier isn't in the stored dimension."""
    return join_first_supplier(
        products, warehouse.read(DIM_SUPPLIER).select(SUPPLIER.id, SUPPLIER.key)
    )


def load_dimension(
    warehouse: Warehouse,
    dimension: Dimension,
    source_rows: DataFrame,
    load_time: datetime | None = None,
    **marks,
) -> None:
    """Upsert ``source_rows``, one per id, into the stored dimension. The load is idempotent except for ``updated_at``.

    Existing ids keep their surrogate key and have their ``refreshed`` columns updated; new ids get the next keys.
    Suppliers must be loaded before products, and products whose first supplier is missing are skipped.
    """
    table = warehouse.table(dimension.table)
    incoming = _prepare_incoming_rows(
        warehouse, dimension, source_rows, load_time or datetime.now(UTC)
    )
    rows = assign_surrogate_keys(table, incoming)
    if not table.is_blank:
        rows = _apply_updates(table.read(), incoming, dimension).unionByName(rows)
    table.replace(rows, **marks)


def insert_missing_rows(sources: Sources, warehouse: Warehouse) -> None:
    """Insert extract rows whose ids are missing from the dimensions. Existing rows may be newer, so aren't updated.

    A dimension is read only if its extract has changed or, for products, suppliers have been added.
    """
    load_time = datetime.now(UTC)

    def insert_missing(dimension: Dimension) -> None:
        table = warehouse.table(dimension.table)
        marks = {"inserted_extract": sources.stamp(dimension.extract)}
        if dimension is PRODUCT:
            marks["inserted_for_suppliers"] = warehouse.table(
                DIM_SUPPLIER
            ).version.highest_key
        if not table.has_marks(**marks):
            missing = assign_surrogate_keys(
                table,
                _prepare_incoming_rows(
                    warehouse, dimension, sources.table(dimension.extract), load_time
                ),
            )
            table.append(missing, **marks)

    for_each_dimension(warehouse, insert_missing)


def for_each_dimension(warehouse: Warehouse, load: Callable[[Dimension], None]) -> None:
    """Run ``load`` on the five dimensions concurrently, except that suppliers are loaded before products."""

    def load_sequentially(dimensions: Sequence[Dimension]) -> None:
        for dimension in dimensions:
            load(dimension)

    dependency_chains = ([SUPPLIER, PRODUCT], [CUSTOMER], [EMPLOYEE], [SHIPPER])
    run_concurrently(
        warehouse.spark,
        *(partial(load_sequentially, chain) for chain in dependency_chains),
    )


def _prepare_incoming_rows(
    warehouse: Warehouse,
    dimension: Dimension,
    source_rows: DataFrame,
    load_time: datetime,
) -> DataFrame:
    if dimension is PRODUCT:
        source_rows = join_supplier_key(source_rows, warehouse)
    load_timestamp = timestamp_ntz_literal(load_time)
    return dimension.conform(source_rows).withColumns(
        {"created_at": load_timestamp, "updated_at": load_timestamp}
    )


def _apply_updates(
    stored: DataFrame, incoming: DataFrame, dimension: Dimension
) -> DataFrame:
    update_columns = [*dimension.refreshed, "updated_at"]
    updates = incoming.select(dimension.id, F.struct(*update_columns).alias("fresh"))
    column_exprs = {
        name: F.expr(f"if(fresh IS NULL, {name}, fresh.{name})")
        for name in update_columns
    }
    return (
        stored.join(updates, dimension.id, "left")
        .withColumns(column_exprs)
        .drop("fresh")
    )
