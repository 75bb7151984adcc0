"""Functions for building and loading the order line fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmart.functions.dates import date_key, timestamp_ntz_literal
from spendmart.operators.changes import build_current_snapshot
from spendmart.operators.lookup import IdSet
from spendmart.sources.tables import Sources
from spendmart.storage.scratch import materialize, released_afterwards
from spendmart.storage.table import Table
from spendmart.warehouse.calendar import get_stored_date_range
from spendmart.warehouse.dimensions import Dimension
from spendmart.warehouse.intake import taken_through
from spendmart.warehouse.schema import FACT_ORDER_LINES
from spendmart.warehouse.star import StoredStarSchema
from spendmart.warehouse.store import Warehouse


def build_fact_rows(
    star: StoredStarSchema, details: DataFrame, orders: DataFrame
) -> DataFrame:
    """Transform source lines into fact rows with the surrogate keys of the stored dimensions.

    Lines with a null or unknown shipper are kept with a null shipper key. The table assigns ``order_line_key``.
    """
    products = star.products.select("product_id", "product_key", "supplier_key")
    lines = star.admit(details, orders, products, by_order=True)
    missing_columns = {
        "order_line_key",
        "required_date_key",
        "arrived_in_batch",
        "loaded_in_batch",
    } - set(details.columns)
    return lines.join(
        star.shippers.select("shipper_id", "shipper_key"), "shipper_id", "left"
    ).withColumns(
        {
            "order_date_key": date_key("order_date"),
            "shipped_date_key": date_key("shipped_date"),
            "order_year": F.year("order_date"),
            "order_id_dd": F.col("order_id"),
            **{name: F.lit(None).cast("int") for name in sorted(missing_columns)},
        }
    )


def open_fact_for_append(warehouse: Warehouse, load_type: str) -> Table:
    """Open the fact table for appending. It must be empty or populated by the same ``load_type``."""
    fact = warehouse.table(FACT_ORDER_LINES)
    if fact.marks.get("fed_by", load_type) != load_type:
        raise RuntimeError(
            f"{fact.folder} is fed by {fact.marks['fed_by']}; appending by {load_type} would double lines."
        )
    return fact


def append_lines(
    sources: Sources, warehouse: Warehouse, fact: Table, details: DataFrame, **marks
) -> None:
    """Append a batch's source lines that aren't in the fact table yet; a merge may already have loaded some."""
    order_ids = IdSet(details, "order_id", is_small=not fact.is_blank)
    orders = get_merged_orders(order_ids, sources.orders, sources, fact)
    # Keep the first batch's dimension markers, because the lines it skipped aren't retried until a refresh.
    initial_marks = get_dimension_markers(warehouse) if fact.is_blank else {}
    with released_afterwards():
        missing = (
            details if fact.is_blank else _find_missing_lines(fact, details, order_ids)
        )
        fact.append(
            build_fact_rows(StoredStarSchema(warehouse), missing, orders),
            **initial_marks,
            **marks,
        )


def _find_missing_lines(fact: Table, details: DataFrame, order_ids: IdSet) -> DataFrame:
    """Return the lines that aren't in the fact table, comparing ids only.

    The matching ids are materialized so that Spark can tell whether they are few enough to broadcast.
    """
    stored_ids = (
        fact.read().filter(order_ids.may_hold("order_id")).selectExpr("line_id AS id")
    )
    return details.join(
        materialize(stored_ids.join(details, "id", "left_semi")), "id", "left_anti"
    )


def get_merged_orders(
    order_ids: IdSet, extract: DataFrame, sources: Sources, fact: Table
) -> DataFrame:
    """Look up ``order_ids`` in ``extract`` and apply the changes that have been merged into the fact table so far.

    The result may include orders outside ``order_ids``. The join to the lines drops those without an extra shuffle.
    """
    orders = order_ids.candidates_in(extract, "id")
    if high_watermark := taken_through(fact, "src_order_changes"):
        merged_changes = sources.order_changes.filter(
            F.col("changed_at") <= timestamp_ntz_literal(high_watermark)
        )
        return build_current_snapshot(
            orders, order_ids.candidates_in(merged_changes, "id")
        )
    return orders


def get_dimension_markers(warehouse: Warehouse) -> dict:
    """Return the dimensions' high watermarks, which a refresh uses to find rows and dates new to the fact table."""
    return {
        "known_keys": StoredStarSchema(warehouse).highest_keys,
        "span": get_stored_date_range(warehouse),
    }


def add_source_ids(
    df: DataFrame, warehouse: Warehouse, *dimensions: Dimension
) -> DataFrame:
    """Look up the source id for the surrogate key of each of ``dimensions``. A null key gives a null id."""
    for dimension in dimensions:
        df = df.join(
            warehouse.read(dimension.table).select(dimension.key, dimension.id),
            dimension.key,
            "left",
        )
    return df
