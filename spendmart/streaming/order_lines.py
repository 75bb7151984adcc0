"""Jobs that consume the order line stream, looking up orders and dimensions as of each batch's processing time."""

from abc import abstractmethod
from dataclasses import replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmart.functions.dates import is_in_dates
from spendmart.functions.money import total
from spendmart.functions.rules import STANDARD_SEGMENTS
from spendmart.operators.frames import union_all
from spendmart.operators.lookup import IdSet
from spendmart.sources.tables import Sources
from spendmart.storage.scratch import materialize
from spendmart.storage.table import Table, TableSpec
from spendmart.streaming.base import MicroBatch, StreamJob
from spendmart.warehouse.calendar import Span, extend_calendar_for_orders
from spendmart.warehouse.dimensions import insert_missing_rows
from spendmart.warehouse.fact import (
    append_lines,
    open_fact_for_append,
    get_merged_orders,
)
from spendmart.warehouse.held_lines import (
    get_ready_lines,
    pending_lines_spec,
    buffer_early_lines,
    get_pending_lines,
)
from spendmart.warehouse.schema import FACT_ORDER_LINES
from spendmart.warehouse.star import SourceStarSchema
from spendmart.warehouse.store import Warehouse

WEEKLY_SUPPLIER_SPEND = TableSpec(
    "weekly_supplier_spend",
    """supplier_id bigint, week_start date, net_spend decimal(18,2), units bigint, line_count bigint,
    last_received_at timestamp_ntz""",
    key=["supplier_id", "week_start"],
    cluster_by=["week_start"],
    sort_by=["week_start"],
)

CUSTOMER_SEGMENTS = TableSpec(
    "customer_segments",
    """customer_id bigint, order_count bigint, lifetime_spend decimal(18,2), last_order_date date,
    customer_segment string""",
    key=["customer_id"],
    range_by=["customer_id"],
)

COUNTED_ORDERS = TableSpec(
    "customer_segments_orders",
    "order_id bigint",
    key=["order_id"],
    range_by=["order_id"],
)


class OrderLineJob(StreamJob):
    """Streams both lines and orders, buffering a line until its order has arrived and the calendar covers its date.

    Set ``static_lookups`` if only the order lines receive new data. There is then nothing to wait for, so buffering is
    skipped. The setting is part of the job's checkpoint, so it can't be changed later.
    """

    follows = "src_order_details"

    def __init__(
        self, sources: Sources, warehouse: Warehouse, static_lookups: bool = False
    ):
        super().__init__(sources, warehouse)
        self.static_lookups = static_lookups

    @abstractmethod
    def add(self, batch: MicroBatch, date_range: Span) -> None:
        """Update the job's tables with the lines in ``batch`` that qualify for the fact table."""

    def calendar_for(self, order_date_range: Span) -> Span:
        """Return the calendar's date range, given the date range of the orders seen so far."""
        return order_date_range

    def orders_of(self, batch: MicroBatch) -> DataFrame:
        return batch.ids("order_id").rows_in(self.sources.orders, "id")

    def waiting(self) -> DataFrame:
        """Return the source lines that are still buffered."""
        return get_pending_lines(self.warehouse.table(pending_lines_spec(self.name)))

    def read(self, files_per_batch: int | None) -> DataFrame:
        lines = super().read(files_per_batch)
        if self.static_lookups:
            return lines
        orders = self.sources.stream("src_orders", files_per_batch)
        return union_all(
            [
                lines,
                orders.select(
                    F.struct("id", "order_date", "shipped_date").alias("header")
                ),
            ]
        )

    def apply(self, batch: MicroBatch) -> None:
        if self.static_lookups:
            self.add(batch, self._static_span)
            return
        pending_table = self.warehouse.table(pending_lines_spec(self.name))
        lines = (
            batch.rows.filter("header IS NULL")
            .drop("header")
            .withColumn("arrived_in_batch", F.lit(batch.number))
        )
        if batch.is_new_to(pending_table):
            orders = batch.rows.filter("header IS NOT NULL").select("header.*")
            date_range = self.calendar_for(
                Span(*pending_table.marks.get("span", ())) | Span.of(orders)
            )

            def lookup_orders(order_lines: DataFrame) -> DataFrame:
                return self.orders_of(replace(batch, rows=order_lines))

            buffer_early_lines(
                pending_table, lines, orders, lookup_orders, date_range, **batch.mark
            )
        self.add(
            replace(batch, rows=get_ready_lines(pending_table, lines)),
            Span(*pending_table.marks["span"]),
        )

    @cached_property
    def _static_span(self) -> Span:
        return self.calendar_for(Span.of(self.sources.orders))

    def _admitted(
        self, batch: MicroBatch, order_ids: IdSet, date_range: Span, by_order: bool
    ) -> DataFrame:
        star = SourceStarSchema(self.sources, date_range)
        products = star.products.select("product_id", "supplier_id")
        return star.admit(
            batch.rows, order_ids.rows_in(self.sources.orders, "id"), products, by_order
        )


class FactLoad(OrderLineJob):
    """Appends incoming lines to the fact table, after inserting any new dates and ids into the dimensions."""

    name = "fact_load"
    tables = (FACT_ORDER_LINES, pending_lines_spec(name))

    def prepare(self) -> None:
        open_fact_for_append(self.warehouse, "stream")
        insert_missing_rows(self.sources, self.warehouse)

    def calendar_for(self, order_date_range: Span) -> Span:
        return extend_calendar_for_orders(self.warehouse, order_date_range)

    def orders_of(self, batch: MicroBatch) -> DataFrame:
        fact = self.warehouse.table(FACT_ORDER_LINES)
        return get_merged_orders(
            batch.ids("order_id"), self.sources.orders, self.sources, fact
        )

    def add(self, batch: MicroBatch, date_range: Span) -> None:
        fact = open_fact_for_append(self.warehouse, "stream")
        if batch.is_new_to(fact):
            insert_missing_rows(self.sources, self.warehouse)
            lines = batch.rows.withColumn("loaded_in_batch", F.lit(batch.number))
            append_lines(
                self.sources, self.warehouse, fact, lines, fed_by="stream", **batch.mark
            )

    def result(self) -> DataFrame:
        return self.warehouse.read(FACT_ORDER_LINES)


class WeeklySupplierSpend(OrderLineJob):
    """Maintains spend per supplier and order week (starting Monday). Late lines always count toward their week."""

    name = "weekly_supplier_spend"
    tables = (WEEKLY_SUPPLIER_SPEND, pending_lines_spec(name))

    def add(self, batch: MicroBatch, date_range: Span) -> None:
        totals = self.warehouse.table(WEEKLY_SUPPLIER_SPEND)
        if not batch.is_new_to(totals):
            return
        week_start = F.date_sub("order_date", F.weekday("order_date"))
        increments = (
            self._admitted(batch, batch.ids("order_id"), date_range, by_order=False)
            .groupBy("supplier_id", week_start.alias("week_start"))
            .agg(
                total("net_amount").alias("net_spend"),
                F.sum("quantity").alias("units"),
                F.count("*").alias("line_count"),
                F.max("received_at").alias("last_received_at"),
            )
        )
        if totals.is_blank:
            totals.replace(increments, **batch.mark)
            return
        increments = materialize(increments)
        week_filter = is_in_dates(
            "week_start",
            (week for (week,) in increments.select("week_start").distinct().collect()),
        )
        totals.upsert(
            _increment_totals(totals, week_filter, increments, "last_received_at"),
            within=week_filter,
            **batch.mark,
        )

    def result(self) -> DataFrame:
        return self.warehouse.table(WEEKLY_SUPPLIER_SPEND).read()


class CustomerSegments(OrderLineJob):
    """Maintains each customer's order count, spend and value segment.

    An order whose lines arrive in several batches must be counted once. Counted orders are tracked in a separate table
    rather than in a set per customer, which for a large customer would not fit in a single task.
    """

    name = "customer_segments"
    tables = (CUSTOMER_SEGMENTS, COUNTED_ORDERS, pending_lines_spec(name))

    def add(self, batch: MicroBatch, date_range: Span) -> None:
        segments = self.warehouse.table(CUSTOMER_SEGMENTS)
        counted_orders = self.warehouse.table(COUNTED_ORDERS)
        if not batch.is_new_to(counted_orders):
            return
        order_ids = batch.ids("order_id")
        already_counted = (
            counted_orders.read()
            .filter(order_ids.may_hold("order_id"))
            .withColumn("is_counted", F.lit(True))
        )
        orders = materialize(
            self._admitted(batch, order_ids, date_range, by_order=True)
            .groupBy("order_id", "customer_id", "order_date")
            .agg(total("net_amount").alias("net"))
            .join(already_counted, "order_id", "left")
        )
        # Write the segments first: a retry of this batch must still see its orders as uncounted.
        if batch.is_new_to(segments):
            increments = orders.groupBy("customer_id").agg(
                F.count_if(F.isnull("is_counted")).alias("order_count"),
                total("net").alias("lifetime_spend"),
                F.max("order_date").alias("last_order_date"),
            )
            pruning_filter = (
                replace(batch, rows=orders).ids("customer_id").may_hold("customer_id")
            )
            updated = _increment_totals(
                segments, pruning_filter, increments, "last_order_date"
            )
            labelled = updated.withColumn("customer_segment", STANDARD_SEGMENTS.label())
            segments.upsert(labelled, within=pruning_filter, **batch.mark)
        counted_orders.append(orders.filter("is_counted IS NULL"), **batch.mark)

    def result(self) -> DataFrame:
        return self.warehouse.table(CUSTOMER_SEGMENTS).read()


def _increment_totals(
    totals: Table, pruning_filter: Column, increments: DataFrame, max_column: str
) -> DataFrame:
    """Return the updated totals for the keys in ``increments``, all of which must match ``pruning_filter``.

    ``max_column`` takes the greater of the stored and incoming values instead of their sum.
    """
    key_columns = list(totals.spec.key)
    measure_columns = increments.drop(*key_columns).columns
    stored = (
        totals.read()
        .filter(pruning_filter)
        .select(*key_columns, F.struct(*measure_columns).alias("stored"))
    )
    column_exprs = {
        name: F.expr(f"{name} + coalesce(stored.{name}, 0)") for name in measure_columns
    }
    column_exprs[max_column] = F.greatest(max_column, f"stored.{max_column}")
    return increments.join(stored, key_columns, "left").withColumns(column_exprs)
