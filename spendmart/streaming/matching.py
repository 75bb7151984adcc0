"""Stream-stream join of order lines and order headers, regardless of arrival order."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmart.functions.dates import is_in_dates, day_literal
from spendmart.functions.money import net_amount
from spendmart.operators.frames import union_all
from spendmart.session import run_concurrently
from spendmart.sources.schemas import ORDER_DETAIL_COLUMNS
from spendmart.storage.table import TableSpec
from spendmart.streaming.base import MicroBatch, StreamJob

MATCH_WINDOW = timedelta(days=7)

_ARRIVAL_COLUMNS = "day date, batch bigint, month date"
_DATE_LAYOUT = {"partition_by": ["month"], "cluster_by": ["month"], "sort_by": ["day"]}

MATCHED_LINES = TableSpec(
    "matched_order_lines",
    """line_id bigint, order_id bigint, product_id bigint, customer_id bigint, order_date timestamp_ntz,
    matched_at timestamp_ntz, line_came_first boolean, net_amount decimal(18,2)""",
    key=["line_id"],
)

SEEN_ORDERS = TableSpec(
    "matching_seen_orders",
    f"order_id bigint, customer_id bigint, order_date timestamp_ntz, order_at timestamp_ntz, {_ARRIVAL_COLUMNS}",
    **_DATE_LAYOUT,
)

PENDING_LINES = TableSpec(
    "matching_waiting_lines",
    f"line_id bigint, {ORDER_DETAIL_COLUMNS}, line_at timestamp_ntz, {_ARRIVAL_COLUMNS}",
    **_DATE_LAYOUT,
)


class OrderLineMatch(StreamJob):
    """Joins each line to its order if the two were received within ``MATCH_WINDOW`` of each other.

    A watermarked join would drop the rows of a file that arrives out of order. Instead, seen orders and pending lines
    are stored by received date, and a batch reads only the dates within the match window of its own rows.
    """

    name = "order_line_match"
    follows = "src_order_details"
    tables = (MATCHED_LINES, SEEN_ORDERS, PENDING_LINES)

    def read(self, files_per_batch: int | None) -> DataFrame:
        lines = self.sources.stream(self.follows, files_per_batch).filter(
            "order_id IS NOT NULL"
        )
        lines = lines.withColumnsRenamed({"id": "line_id", "received_at": "line_at"})
        orders = self.sources.stream("src_orders", files_per_batch).selectExpr(
            "id AS order_id", "customer_id", "order_date", "received_at AS order_at"
        )
        received_date = F.to_date(F.coalesce("line_at", "order_at"))
        return union_all([lines, orders]).withColumns(
            {"day": received_date, "month": F.trunc(received_date, "month")}
        )

    def apply(self, batch: MicroBatch) -> None:
        matched_lines, seen_orders, pending_lines = self.open_tables()
        incoming = batch.rows.withColumn("batch", F.lit(batch.number))
        # A replayed batch may have written its own rows already, so read only the state from earlier batches.
        state_filter = F.col("batch") < batch.number
        if batch.number > 0:
            state_filter &= _match_window_filter(incoming)

        new_orders = incoming.filter("order_at IS NOT NULL").select(
            *SEEN_ORDERS.schema.names
        )
        new_lines = incoming.filter("line_at IS NOT NULL").select(
            *PENDING_LINES.schema.names
        )
        orders = new_orders.union(seen_orders.read().filter(state_filter))
        rows_by_table = {
            matched_lines: _match_lines_to_orders(new_lines, orders).union(
                _match_lines_to_orders(
                    pending_lines.read().filter(state_filter), new_orders
                )
            ),
            pending_lines: new_lines.join(orders, "order_id", "left_anti"),
            seen_orders: new_orders,
        }
        tables_to_write = [table for table in rows_by_table if batch.is_new_to(table)]
        run_concurrently(
            self.warehouse.spark,
            *(
                partial(table.append, rows_by_table[table], **batch.mark)
                for table in tables_to_write
            ),
        )

    def result(self) -> DataFrame:
        return self.warehouse.table(MATCHED_LINES).read()

    def forget(self, delivered_before: date) -> None:
        """Evict old state. Call between runs, once all rows received before ``delivered_before`` are processed."""
        retention_filter = F.col("day") >= day_literal(delivered_before - MATCH_WINDOW)
        for table in map(self.warehouse.table, (SEEN_ORDERS, PENDING_LINES)):
            table.replace(table.read().filter(retention_filter))


def _match_window_filter(incoming: DataFrame) -> Column:
    """Build a filter on the dates that ``incoming`` can match. Literals enable partition pruning and page skipping."""
    window_day = F.explode(
        F.sequence(F.col("day") - MATCH_WINDOW.days, F.col("day") + MATCH_WINDOW.days)
    ).alias("day")
    candidate_days = incoming.select("day").distinct().select(window_day).distinct()
    days = [
        day
        for (day,) in candidate_days.filter(
            F.col("day").between(*map(day_literal, (date.min, date.max)))
        ).collect()
    ]
    return is_in_dates("month", {day.replace(day=1) for day in days}) & is_in_dates(
        "day", days
    )


def _match_lines_to_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    within_window = F.col("line_at").between(
        F.col("order_at") - MATCH_WINDOW, F.col("order_at") + MATCH_WINDOW
    )
    matched = (
        lines.join(orders, "order_id")
        .filter(within_window)
        .withColumn("net_amount", net_amount())
    )
    return matched.selectExpr(
        "line_id",
        "order_id",
        "product_id",
        "customer_id",
        "order_date",
        "greatest(line_at, order_at) AS matched_at",
        "line_at < order_at AS line_came_first",
        "net_amount",
    )
