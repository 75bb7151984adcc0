"""Change data capture (CDC) jobs that handle late, duplicate and out-of-order change records.

Each job first merges a batch into its state with an order-independent operation, and then derives the output rows for
the ids in that batch from the state.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmart.functions.dates import now_literal
from spendmart.functions.rules import available_units, is_low_on_stock
from spendmart.operators.changes import (
    deduplicate_images,
    get_latest_images,
    log_position,
)
from spendmart.operators.frames import join_aggregate, union_all
from spendmart.operators.lookup import IdSet
from spendmart.storage.scratch import materialize
from spendmart.storage.table import TableSpec
from spendmart.streaming.base import MicroBatch, StreamJob
from spendmart.warehouse.dimensions import (
    PRODUCT,
    SUPPLIER,
    load_dimension,
    join_supplier_key,
)
from spendmart.warehouse.keys import assign_surrogate_keys
from spendmart.warehouse.schema import DIM_PRODUCT

OPEN_ORDERS = TableSpec(
    "open_orders",
    """order_id bigint, customer_id bigint, employee_id bigint, order_date timestamp_ntz, required_date date,
    shipping_fee decimal(10,2), last_change_id bigint""",
    key=["order_id"],
    range_by=["order_id"],
)

REORDER_ALERTS = TableSpec(
    "reorder_alerts",
    "product_id bigint, available_units bigint, reorder_level int, low_since timestamp_ntz",
    key=["product_id"],
    range_by=["product_id"],
)

STOCK_LEVELS = TableSpec(
    "reorder_alerts_levels",
    "id bigint, changed_at timestamp_ntz, change_id bigint, is_low boolean, available_units bigint, reorder_level int",
    range_by=["id", "changed_at"],
)

_PRODUCT_CHANGE_TYPE = """struct<changed_at timestamp_ntz, change_id bigint, product_name string, category string,
    quantity_per_unit string, list_price decimal(10,2), reorder_level int, discontinued int, supplier_key bigint>"""

PRODUCT_CHANGE_BOUNDS = TableSpec(
    "dim_product_change_bounds",
    f"id bigint, earliest {_PRODUCT_CHANGE_TYPE}, latest {_PRODUCT_CHANGE_TYPE}, is_new boolean",
    key=["id"],
    range_by=["id"],
)


class OpenOrders(StreamJob):
    """Maintains a table of the orders that are neither shipped nor cancelled.

    The state also retains the latest change of closed orders, so that a late-arriving older change can't reopen them.
    """

    name = "open_orders"
    follows = "src_order_changes"
    tables = (OPEN_ORDERS,)

    def prepare(self) -> None:
        open_orders = self.warehouse.table(OPEN_ORDERS)
        if open_orders.is_blank:
            unshipped = self.sources.orders.filter("shipped_date IS NULL")
            open_orders.replace(
                unshipped.selectExpr("*", "id AS order_id", "NULL AS last_change_id")
            )

    def read(self, files_per_batch: int | None) -> DataFrame:
        return get_latest_images(super().read(files_per_batch).drop("shipper_id"))

    def apply(self, batch: MicroBatch) -> None:
        # Write replayed batches too: the upsert is idempotent, and Spark commits state only as the rows are consumed.
        updates = materialize(
            batch.rows.withColumnsRenamed(
                {"id": "order_id", "change_id": "last_change_id"}
            )
        )
        pruning_filter = IdSet(updates, "order_id").may_hold("order_id")
        self.warehouse.table(OPEN_ORDERS).upsert(
            updates,
            F.expr("deleted OR shipped_date IS NOT NULL"),
            within=pruning_filter,
        )

    def result(self) -> DataFrame:
        return self.warehouse.read(OPEN_ORDERS)


class ReorderAlerts(StreamJob):
    """Maintains an alert for each product at or below its reorder level, with the start time of the low-stock period.

    A late change can extend or split that period at any point, so the state keeps a narrow history of all stock levels.
    The history is range-partitioned by product, and a batch reads only the affected ranges.
    """

    name = "reorder_alerts"
    follows = "src_product_changes"
    tables = (STOCK_LEVELS, REORDER_ALERTS)

    def prepare(self) -> None:
        alerts = self.warehouse.table(REORDER_ALERTS)
        if alerts.is_blank:
            low_stock = _select_stock_levels(self.sources.products).filter("is_low")
            alerts.replace(
                low_stock.selectExpr("*", "id AS product_id", "NULL AS low_since")
            )

    def apply(self, batch: MicroBatch) -> None:
        state, alerts = self.open_tables()
        if batch.is_new_to(state):
            state.append(
                _select_stock_levels(batch.rows, "changed_at", "change_id"),
                **batch.mark,
            )
        if batch.is_new_to(alerts):
            ids = batch.ids("id")
            stock_history = ids.rows_in(
                union_all([state.read(), _select_stock_levels(self.sources.products)]),
                "id",
            )
            alerts.upsert(
                _compute_stock_status(stock_history),
                ~F.col("is_low"),
                within=ids.may_hold("product_id"),
                **batch.mark,
            )

    def result(self) -> DataFrame:
        return self.warehouse.read(REORDER_ALERTS)


class ProductUpsert(StreamJob):
    """Maintains the product dimension as if every change had been applied in event-time order.

    The latest change of a product sets its price and discontinued flag. A product first seen in the change log takes
    its other columns from its earliest change, even if that arrives last. Changes without a known supplier are ignored.
    """

    name = "product_upsert"
    follows = "src_product_changes"
    tables = (PRODUCT_CHANGE_BOUNDS, DIM_PRODUCT)

    def prepare(self) -> None:
        for dimension in (SUPPLIER, PRODUCT):
            if self.warehouse.table(dimension.table).is_blank:
                load_dimension(
                    self.warehouse, dimension, self.sources.table(dimension.extract)
                )

    def apply(self, batch: MicroBatch) -> None:
        state, products = self.open_tables()
        ids = batch.ids("id")
        stored_products = ids.rows_in(
            products.read().withColumnRenamed("product_id", "id"), "id"
        )
        if batch.is_new_to(state):
            changes = join_supplier_key(batch.rows, self.warehouse)
            bounds = _merge_change_bounds(
                ids.rows_in(state.read(), "id"), changes, stored_products
            )
            state.upsert(bounds, within=ids.may_hold("id"), **batch.mark)
        if batch.is_new_to(products):
            rows = materialize(
                _build_product_rows(ids.rows_in(state.read(), "id"), stored_products)
            )
            is_new = F.isnull(PRODUCT.key)
            keyed_rows = rows.filter(~is_new).unionByName(
                assign_surrogate_keys(products, rows.filter(is_new))
            )
            products.upsert(keyed_rows, within=ids.may_hold("product_id"), **batch.mark)

    def result(self) -> DataFrame:
        """Return the dimension with the ``last_change_id`` applied to each product."""
        bounds = self.warehouse.table(PRODUCT_CHANGE_BOUNDS).read()
        last_change_ids = bounds.selectExpr(
            "id AS product_id", "latest.change_id AS last_change_id"
        )
        return self.warehouse.read(DIM_PRODUCT).join(
            last_change_ids, "product_id", "left"
        )


def _select_stock_levels(products: DataFrame, *extra_columns: str) -> DataFrame:
    stock_columns = (
        is_low_on_stock().alias("is_low"),
        available_units().alias("available_units"),
        "reorder_level",
    )
    return products.select("id", *extra_columns, *stock_columns)


def _compute_stock_status(levels: DataFrame) -> DataFrame:
    """Return each product's latest stock level and ``low_since``, the start of its current low-stock period."""
    levels = deduplicate_images(levels).withColumn("position", log_position())
    last_above_reorder = (
        levels.filter("NOT is_low")
        .groupBy("id")
        .agg(F.max("position").alias("recovery"))
    )
    return (
        join_aggregate(levels, last_above_reorder, "id", "left")
        .filter("recovery IS NULL OR position >= recovery")
        .groupBy("id")
        .agg(
            F.expr(
                "max_by(struct(is_low, available_units, reorder_level), position) AS last"
            ),
            F.expr("min(if(is_low, position, NULL)) AS start"),
        )
        .selectExpr("id AS product_id", "last.*", "start.changed_at AS low_since")
    )


def _merge_change_bounds(
    bounds: DataFrame, changes: DataFrame, stored_products: DataFrame
) -> DataFrame:
    """Return each product's earliest and latest change, and whether it was new to the dimension when first changed."""
    change = F.struct(*PRODUCT_CHANGE_BOUNDS.schema["latest"].dataType.names)
    return (
        union_all(
            [
                bounds,
                changes.select("id", change.alias("earliest"), change.alias("latest")),
            ]
        )
        .groupBy("id")
        .agg(
            F.min("earliest").alias("earliest"),
            F.max("latest").alias("latest"),
            F.max("is_new").alias("is_new"),
        )
        .join(stored_products.select("id", PRODUCT.key), "id", "left")
        .withColumn("is_new", F.coalesce("is_new", F.isnull(PRODUCT.key)))
    )


def _build_product_rows(bounds: DataFrame, stored_products: DataFrame) -> DataFrame:
    stored = stored_products.select("id", F.struct("*").alias("stored"))
    column_exprs = {name: F.col(f"stored.{name}") for name in DIM_PRODUCT.schema.names}
    for name, source_column in PRODUCT.attributes.items():
        initial_value = F.expr(f"if(is_new, earliest.{source_column}, stored.{name})")
        column_exprs[name] = (
            F.col(f"latest.{source_column}")
            if name in PRODUCT.refreshed
            else initial_value
        )
    now = now_literal()
    column_exprs |= {
        PRODUCT.id: F.col("id"),
        "created_at": F.coalesce("stored.created_at", now),
        "updated_at": now,
    }
    return bounds.join(stored, "id", "left").select(
        *(expr.alias(name) for name, expr in column_exprs.items())
    )
