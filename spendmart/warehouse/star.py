"""Star schema interface for reports, backed by warehouse tables or derived on the fly from the source tables.

Both implementations share the logic that filters order lines, so every report returns the same result on either.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmart.functions.dates import from_date_key
from spendmart.functions.money import (
    LINE_AMOUNT_TYPE,
    gross_amount,
    has_storable_amounts,
    net_amount,
    total,
)
from spendmart.functions.text import first_supplier_id
from spendmart.sources.tables import Sources
from spendmart.storage.scratch import materialize
from spendmart.storage.table import Table, TableSpec
from spendmart.warehouse import schema
from spendmart.warehouse.calendar import Span, build_calendar, get_order_date_range
from spendmart.warehouse.dimensions import (
    CUSTOMER,
    EMPLOYEE,
    PRODUCT,
    SUPPLIER,
    Dimension,
    join_first_supplier,
)
from spendmart.warehouse.store import Warehouse

LINE_COLUMNS = (
    "line_id",
    "order_id",
    "product_key",
    "supplier_key",
    "customer_key",
    "employee_key",
    "order_date",
    "shipped_date",
    "required_date",
    "unit_price",
    "quantity",
    "discount",
    "gross_amount",
    "net_amount",
    "freight",
)


@dataclass(frozen=True)
class Period:
    """An inclusive range of order dates from ``first`` to ``last``."""

    first: date = date.min
    last: date = date.max

    def __post_init__(self):
        if self.last < self.first:
            raise ValueError(f"The period {self} ends before it starts.")

    def __str__(self) -> str:
        return f"{self.first}_{self.last}"

    def holds_line(self) -> Column:
        """Return a fact table filter that prunes partitions by year and skips row groups and pages by date key."""
        date_keys = (
            bound.year * 10000 + bound.month * 100 + bound.day
            for bound in (self.first, self.last)
        )
        return F.col("order_year").between(self.first.year, self.last.year) & F.col(
            "order_date_key"
        ).between(*date_keys)


class StarSchema(ABC):
    """Base class exposing the dimensions, their date range as a single-row ``span``, and the fact via :meth:`lines`."""

    suppliers: DataFrame
    products: DataFrame
    customers: DataFrame
    employees: DataFrame
    calendar: DataFrame
    span: DataFrame

    @abstractmethod
    def lines(self, *attributes: str, by_order: bool = False) -> DataFrame:
        """Return the fact table's ``LINE_COLUMNS`` plus the given ``attributes`` from :attr:`catalog`.

        Set ``by_order`` if the next step groups lines by order rather than by product or supplier. It affects only
        how the rows are partitioned.
        """

    @abstractmethod
    def product_sales(self, *measures: Column, per: Sequence[Column] = ()) -> DataFrame:
        """Return the :attr:`catalog` with ``measures`` aggregated by product and the ``per`` expressions.

        Lines are aggregated before joining the catalog, so popular products don't skew the join. A product without
        lines gets a single row with null measures.
        """

    @abstractmethod
    def within_calendar(self, df: DataFrame, date_col: str) -> DataFrame:
        """Filter ``df`` to rows whose ``date_col`` is in the date dimension."""

    @abstractmethod
    def with_key(self, df: DataFrame, dimension: Dimension) -> DataFrame:
        """Filter ``df`` to rows whose id exists in ``dimension`` and add the dimension key."""

    @cached_property
    def supplier_names(self) -> DataFrame:
        """The supplier columns shown in reports."""
        return self.suppliers.selectExpr(
            "supplier_key",
            "supplier_id",
            "company_name AS supplier",
            "country AS supplier_country",
        )

    @cached_property
    def catalog(self) -> DataFrame:
        """The product dimension joined with :attr:`supplier_names`."""
        return self.products.join(self.supplier_names, "supplier_key")

    @property
    def first_day(self) -> Column:
        return self.span.select("first_day").scalar()

    @property
    def last_day(self) -> Column:
        """The last date in the date dimension, which reports use as their as-of date."""
        return self.span.select("last_day").scalar()

    def orders(self) -> DataFrame:
        """Aggregate the fact table to one row per order, so counting orders needs no distinct."""
        orders = self.lines(by_order=True).groupBy(
            "order_id", "customer_key", "employee_key", "order_date"
        )
        return orders.agg(total("net_amount").alias("net_amount"))

    def admit(
        self,
        order_details: DataFrame,
        orders: DataFrame,
        products: DataFrame,
        by_order: bool = False,
    ) -> DataFrame:
        """Return the ``order_details`` valid for the fact table, with amounts, order columns and dimension keys.

        A valid line has an order within the date dimension, a known customer, employee and product, and amounts that
        fit the fact's column types. Orders are validated before the join, so lines are shuffled at most twice. All
        dimensions grow over time, so broadcasting them is left to Spark's size threshold. Orders and lines are never
        broadcast: they compress so well that file size is a poor estimate of their size in memory.
        """
        lines = _add_amounts(order_details)
        headers = self._headers(orders)
        if by_order:
            return lines.join(products, "product_id").join(headers, "order_id")
        return lines.join(headers, "order_id").join(products, "product_id")

    def _headers(self, orders: DataFrame) -> DataFrame:
        headers = orders.selectExpr(
            "id AS order_id",
            "customer_id",
            "employee_id",
            "shipper_id",
            "date(order_date) AS order_date",
            "date(shipped_date) AS shipped_date",
            "required_date",
            "shipping_fee AS freight",
        )
        headers = self.within_calendar(headers, "order_date")
        return self.with_key(self.with_key(headers, CUSTOMER), EMPLOYEE).hint("merge")


def _add_amounts(order_details: DataFrame) -> DataFrame:
    amounts = {
        "gross_amount": gross_amount(LINE_AMOUNT_TYPE),
        "net_amount": net_amount(LINE_AMOUNT_TYPE),
    }
    return (
        order_details.filter(has_storable_amounts())
        .withColumnRenamed("id", "line_id")
        .withColumns(amounts)
    )


class SourceStarSchema(StarSchema):
    """A star schema view over the source tables, using source ids as keys. It needs no warehouse and is never stale.

    Pass the orders' date range as ``span``, if known, to avoid an extra scan.
    """

    def __init__(self, sources: Sources, span: Span | None = None):
        self.sources = sources
        self._known_span = span

    @cached_property
    def suppliers(self) -> DataFrame:
        return SUPPLIER.conform(self.sources.suppliers, "id AS supplier_key")

    @cached_property
    def customers(self) -> DataFrame:
        return CUSTOMER.conform(self.sources.customers, "id AS customer_key")

    @cached_property
    def employees(self) -> DataFrame:
        return EMPLOYEE.conform(self.sources.employees, "id AS employee_key")

    @cached_property
    def catalog(self) -> DataFrame:
        """The catalog built with a single join; the base implementation would join suppliers twice."""
        products_with_supplier = join_first_supplier(
            self.sources.products, self.supplier_names
        )
        return PRODUCT.conform(
            products_with_supplier,
            "id AS product_key",
            "supplier_id",
            "supplier",
            "supplier_country",
        )

    @cached_property
    def products(self) -> DataFrame:
        products_with_supplier = self.with_key(
            self.sources.products.withColumn("supplier_id", first_supplier_id()),
            SUPPLIER,
        )
        return PRODUCT.conform(
            products_with_supplier, "id AS product_key", "supplier_id"
        )

    @cached_property
    def span(self) -> DataFrame:
        return (
            self._known_span.row(self.sources.spark)
            if self._known_span
            else get_order_date_range(self.sources.orders)
        )

    @cached_property
    def calendar(self) -> DataFrame:
        return build_calendar(self.span)

    def lines(self, *attributes: str, by_order: bool = False) -> DataFrame:
        columns = list(
            dict.fromkeys(["product_id", "product_key", "supplier_key", *attributes])
        )
        if set(columns) <= set(self.products.columns):
            products = self.products.select(columns)
        else:
            # Materialize because Spark overestimates the size of a join result and might broadcast the lines instead.
            products = materialize(self.catalog.select(columns))
        valid_lines = self.admit(
            self.sources.order_details, self.sources.orders, products, by_order
        )
        return valid_lines.selectExpr(*LINE_COLUMNS, *attributes)

    def product_sales(self, *measures: Column, per: Sequence[Column] = ()) -> DataFrame:
        lines = _add_amounts(self.sources.order_details).join(
            self._headers(self.sources.orders), "order_id"
        )
        return self.catalog.join(
            lines.groupBy("product_id", *per).agg(*measures), "product_id", "left"
        )

    def within_calendar(self, df: DataFrame, date_col: str) -> DataFrame:
        return df.filter(F.col(date_col).between(self.first_day, self.last_day))

    def with_key(self, df: DataFrame, dimension: Dimension) -> DataFrame:
        ids = self.sources.table(dimension.extract).selectExpr(f"id AS {dimension.id}")
        return df.join(ids, dimension.id, "left_semi").withColumn(
            dimension.key, F.col(dimension.id)
        )


def read_source_star(spark: SparkSession, source_dir: str) -> SourceStarSchema:
    """Return a star schema view over the source tables in ``source_dir``."""
    return SourceStarSchema(Sources(spark, source_dir))


def _cached_table_property(spec: TableSpec) -> cached_property:
    return cached_property(lambda star: star.read(spec))


class StoredStarSchema(StarSchema):
    """A snapshot of a warehouse's star schema, taken at construction and unaffected by later loads.

    If ``period`` is given, the fact table is filtered by order date. The dimensions, including dates, are not filtered.
    """

    suppliers = _cached_table_property(schema.DIM_SUPPLIER)
    products = _cached_table_property(schema.DIM_PRODUCT)
    customers = _cached_table_property(schema.DIM_CUSTOMER)
    employees = _cached_table_property(schema.DIM_EMPLOYEE)
    shippers = _cached_table_property(schema.DIM_SHIPPER)
    calendar = _cached_table_property(schema.DIM_DATE)

    def __init__(self, warehouse: Warehouse, period: Period | None = None):
        self.period = period
        # Open the fact table first. Dimensions are loaded before it and never lose rows, so all its foreign keys resolve.
        specs = reversed(schema.STAR_TABLES)
        self._tables = {
            spec.name: Table(warehouse.spark, warehouse.folder, spec) for spec in specs
        }

    def read(self, spec: TableSpec) -> DataFrame:
        return self._tables[spec.name].read()

    @cached_property
    def fact(self) -> DataFrame:
        lines = self.read(schema.FACT_ORDER_LINES)
        return lines.filter(self.period.holds_line()) if self.period else lines

    @property
    def highest_keys(self) -> dict[str, int]:
        """The highest surrogate key of each dimension that generates them."""
        specs = (spec for spec in schema.DIMENSION_TABLES if spec.counter)
        return {
            spec.name: self._tables[spec.name].version.highest_key for spec in specs
        }

    @cached_property
    def span(self) -> DataFrame:
        return self.calendar.selectExpr(
            "min(full_date) AS first_day", "max(full_date) AS last_day"
        )

    def lines(self, *attributes: str, by_order: bool = False) -> DataFrame:
        date_cols = {
            "order_date": from_date_key("order_date_key"),
            "shipped_date": from_date_key("shipped_date_key"),
        }
        lines = self.fact.withColumns(date_cols).selectExpr(*LINE_COLUMNS)
        if not attributes:
            return lines
        product_lookup = (
            self.products
            if set(attributes) <= set(self.products.columns)
            else self.catalog
        )
        return lines.join(
            product_lookup.select("product_key", *attributes), "product_key", "left"
        )

    def product_sales(self, *measures: Column, per: Sequence[Column] = ()) -> DataFrame:
        return self.catalog.join(
            self.lines().groupBy("product_key", *per).agg(*measures),
            "product_key",
            "left",
        )

    def within_calendar(self, df: DataFrame, date_col: str) -> DataFrame:
        return df.join(
            self.calendar.selectExpr(f"full_date AS {date_col}"), date_col, "left_semi"
        )

    def with_key(self, df: DataFrame, dimension: Dimension) -> DataFrame:
        return df.join(
            self.read(dimension.table).select(dimension.id, dimension.key), dimension.id
        )
