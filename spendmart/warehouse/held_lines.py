"""Buffer order lines indefinitely until their order has arrived and the date dimension covers its order date.

A load commits its pending lines before appending to any other table, so a batch that is retried after a failure
makes the same decisions, even if more orders have landed in the meantime.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmart.operators.frames import union_all
from spendmart.operators.lookup import sift, without
from spendmart.sources.schemas import ORDER_DETAIL_COLUMNS
from spendmart.storage.table import Table, TableSpec
from spendmart.warehouse.calendar import Span


def pending_lines_spec(load: str) -> TableSpec:
    """Return the pending table spec. ``waits_for`` is ``order``, ``calendar``, or null if released by the latest batch."""
    columns = f"id bigint, {ORDER_DETAIL_COLUMNS}, received_at timestamp_ntz, arrived_in_batch int, waits_for string"
    return TableSpec(f"{load}_held_lines", columns, key=["id"])


def buffer_early_lines(
    pending_table: Table,
    lines: DataFrame,
    orders: DataFrame,
    lookup_orders: Callable[[DataFrame], DataFrame],
    span: Span,
    skip_waiting: bool = False,
    **marks,
) -> None:
    """Update the pending table for a batch of ``lines`` and ``orders``, given a date dimension covering ``span``.

    ``lookup_orders`` returns the orders for a set of lines. Lines with a missing order are retried only when it
    arrives, so orphaned lines don't cost a lookup in every batch. With ``skip_waiting``, redelivered lines are
    deduplicated against those already pending.
    """
    new_order_ids = orders.selectExpr("id AS order_id", "true AS has_arrived")
    pending_lines = get_pending_lines(pending_table).join(
        new_order_ids, "order_id", "left"
    )
    should_retry = F.expr("has_arrived IS NOT NULL OR waits_for = 'calendar'")
    lines = lines.filter("order_id IS NOT NULL")
    retry_lines = pending_lines.filter(should_retry)

    matched_orders = lookup_orders(union_all([lines, retry_lines]))
    order_dates = matched_orders.selectExpr(
        "id AS order_id", "date(order_date) AS order_day", "true AS has_order"
    )
    is_out_of_range = F.isnotnull("order_day") & ~span.holds("order_day")
    wait_reason = F.when(F.isnull("has_order"), "order").when(
        is_out_of_range, "calendar"
    )

    # Whether a line is buffered depends only on its order, so only the lines of blocked orders need to be shuffled.
    blocked_orders = (
        lines.select("order_id")
        .distinct()
        .join(order_dates, "order_id", "left")
        .filter(wait_reason.isNotNull())
    )
    early_lines = sift(lines, blocked_orders, "order_id")
    if skip_waiting:
        early_lines = early_lines.join(
            get_pending_lines(pending_table), "id", "left_anti"
        )
    candidates = union_all([early_lines, retry_lines])
    updates = candidates.join(order_dates, "order_id", "left").filter(
        wait_reason.isNotNull() | F.isnotnull("waits_for")
    )
    pending_table.replace(
        union_all(
            [
                updates.withColumn("waits_for", wait_reason),
                pending_lines.filter(~should_retry),
            ]
        ),
        span=span,
        **marks,
    )


def get_ready_lines(pending_table: Table, lines: DataFrame) -> DataFrame:
    """Return the lines to load in the latest batch: its unbuffered ``lines`` plus the pending lines it released."""
    released_lines = pending_table.read().filter("waits_for IS NULL").drop("waits_for")
    return without(
        lines.select(released_lines.columns), pending_table.read(), "id"
    ).unionByName(released_lines)


def get_pending_lines(pending_table: Table) -> DataFrame:
    return pending_table.read().filter("waits_for IS NOT NULL")
