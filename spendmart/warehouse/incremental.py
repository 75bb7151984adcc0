"""Incremental batch loads of the fact table, based on when rows arrived in the landing zone."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmart.operators.lookup import IdSet
from spendmart.sources.tables import Sources
from spendmart.storage.table import Table
from spendmart.warehouse.calendar import (
    Span,
    get_stored_date_range,
    extend_calendar_for_orders,
)
from spendmart.warehouse.fact import (
    append_lines,
    open_fact_for_append,
    get_merged_orders,
)
from spendmart.warehouse.held_lines import (
    get_ready_lines,
    pending_lines_spec,
    buffer_early_lines,
)
from spendmart.warehouse.intake import Intake, taken_through
from spendmart.warehouse.store import Warehouse

BATCH_PENDING_LINES = pending_lines_spec("batch_load")

_LINES = "src_order_details"
_ORDERS = "src_orders"


def load_batch(
    sources: Sources, warehouse: Warehouse, received_before: datetime | None = None
) -> None:
    """Append the order lines received since the last batch, optionally only those before ``received_before``.

    Only files containing such lines are read. Late-arriving files are loaded regardless of their lines' timestamps, and
    redelivered lines are deduplicated. The date dimension is extended for new orders; the other dimensions must be
    loaded first. Lines whose order is missing or outside the date dimension are buffered for a later batch. Each table
    commits the batch id together with its rows, so rerunning a complete or partial batch is idempotent.
    """
    fact = open_fact_for_append(warehouse, "batches")
    pending_table = warehouse.table(BATCH_PENDING_LINES)
    intake = Intake(
        sources, warehouse, [_LINES, _ORDERS], received_before, pending_table
    )
    if pending_table.marks.get("batch") != fact.marks.get("batch"):
        # The previous batch failed between committing its pending lines and its fact rows, so finish it first.
        _append_ready_lines(intake, warehouse, fact, pending_table)

    checkpoint = intake.mark(pending_table, _LINES, _ORDERS)
    if pending_table.has_marks(**checkpoint, span=get_stored_date_range(warehouse)):
        return
    batch_id = pending_table.marks.get("batch", 0) + 1
    new_orders = intake.new_to(pending_table, _ORDERS)

    def lookup_orders(lines: DataFrame) -> DataFrame:
        return get_merged_orders(
            IdSet(lines, "order_id", is_small=batch_id > 1),
            intake.known(_ORDERS),
            sources,
            fact,
        )

    date_range = extend_calendar_for_orders(warehouse, Span.of(new_orders))
    new_lines = _read_new_lines(intake, fact, batch_id, intake.end)
    buffer_early_lines(
        pending_table,
        new_lines,
        new_orders,
        lookup_orders,
        date_range,
        skip_waiting=True,
        batch=batch_id,
        **checkpoint
    )
    _append_ready_lines(intake, warehouse, fact, pending_table)


def _append_ready_lines(
    intake: Intake, warehouse: Warehouse, fact: Table, pending_table: Table
) -> None:
    """Append the ready lines, advancing the fact table to the pending table's checkpoint."""
    batch_id = pending_table.marks["batch"]
    offsets = fact.marks.get("taken", {}) | pending_table.marks["taken"]
    new_lines = _read_new_lines(
        intake, fact, batch_id, taken_through(pending_table, _LINES)
    )
    ready_lines = get_ready_lines(pending_table, new_lines).withColumn(
        "loaded_in_batch", F.lit(batch_id)
    )
    append_lines(
        intake.sources,
        warehouse,
        fact,
        ready_lines,
        fed_by="batches",
        batch=batch_id,
        taken=offsets,
    )


def _read_new_lines(
    intake: Intake, fact: Table, batch_id: int, cutoff: datetime
) -> DataFrame:
    return intake.new_to(fact, _LINES, cutoff).withColumn(
        "arrived_in_batch", F.lit(batch_id)
    )
