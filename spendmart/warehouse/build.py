"""Full warehouse build: loads the six dimensions, then the fact table."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmart.session import run_concurrently
from spendmart.sources.tables import Sources
from spendmart.storage.table import Table, TableSpec
from spendmart.warehouse.calendar import Span, extend_calendar
from spendmart.warehouse.dimensions import Dimension, for_each_dimension, load_dimension
from spendmart.warehouse.fact import build_fact_rows, get_dimension_markers
from spendmart.warehouse.schema import DIM_DATE, FACT_ORDER_LINES
from spendmart.warehouse.star import StoredStarSchema
from spendmart.warehouse.store import Warehouse


def build_warehouse(
    sources: Sources,
    warehouse: Warehouse,
    instalments: int = 1,
    stop_after: int | None = None,
) -> bool:
    """Create any missing star schema tables, refresh the dimensions and overwrite the fact table.

    The build reads only the extracts, so previously merged changes are reapplied by the next refresh.

    Every table records the last build that finished loading it, so a build that failed or was stopped early resumes
    when it is rerun on the same source. Readers see the previous version of the fact table until the new one is
    complete.

    ``instalments`` splits the fact load into that many chunks by order id range, which bounds both shuffle space and
    the work lost on failure. ``stop_after`` ends the run after that many chunks, to fit a maintenance window.
    Returns whether the build is complete.
    """
    fact = warehouse.table(FACT_ORDER_LINES)
    build_id = fact.marks.get("build", 0) + 1
    load_dimensions(sources, warehouse, build_id)

    progress = fact.marks.get("unfinished") or {
        "cuts": _order_id_boundaries(sources.orders, instalments),
        "done": 0,
        "lookups": get_dimension_markers(warehouse),
    }
    id_ranges = list(zip([None, *progress["cuts"]], [*progress["cuts"], None]))
    pending_chunks = range(progress["done"], len(id_ranges))
    star = StoredStarSchema(warehouse)
    for chunk_index in pending_chunks[:stop_after]:
        details = sources.order_details.filter(
            _in_range("order_id", *id_ranges[chunk_index])
        )
        orders = sources.orders.filter(_in_range("id", *id_ranges[chunk_index]))
        fact.stage(
            build_fact_rows(star, details, orders),
            unfinished=progress | {"done": chunk_index + 1},
        )
    return _publish_if_complete(fact, build_id)


def load_dimensions(
    sources: Sources, warehouse: Warehouse, build_id: int | None = None
) -> None:
    """Merge the extracts into all six dimensions, skipping any already loaded by ``build_id``."""
    load_time = datetime.now(UTC)

    def needs_load(spec: TableSpec) -> bool:
        return build_id is None or warehouse.table(spec).marks.get("build") != build_id

    def load(dimension: Dimension) -> None:
        if needs_load(dimension.table):
            load_dimension(
                warehouse,
                dimension,
                sources.table(dimension.extract),
                load_time,
                build=build_id,
                taken={},
            )

    def load_calendar() -> None:
        if needs_load(DIM_DATE):
            extend_calendar(warehouse, Span.of(sources.orders), build=build_id)

    run_concurrently(
        warehouse.spark, lambda: for_each_dimension(warehouse, load), load_calendar
    )


def build_temporary_warehouse(sources: Sources) -> Warehouse:
    """Build a complete warehouse that exists for the lifetime of the application."""
    warehouse = Warehouse.temporary(sources.spark)
    build_warehouse(sources, warehouse)
    return warehouse


def _publish_if_complete(fact: Table, build_id: int) -> bool:
    progress = fact.marks["unfinished"]
    is_complete = progress["done"] > len(progress["cuts"])
    if is_complete:
        fact.publish_staged(
            build=build_id,
            unfinished=None,
            fed_by="build",
            taken={},
            **progress["lookups"]
        )
    return is_complete


def _order_id_boundaries(orders: DataFrame, instalments: int) -> list[int]:
    """Return the ids that split the orders into roughly equal chunks.

    Range filters, unlike hash filters, are pushed down to the Parquet reader, which skips the files of other chunks.
    """
    if instalments <= 1:
        return []
    quantiles = [i / instalments for i in range(1, instalments)]
    return sorted(
        set(orders.agg(F.percentile_approx("id", quantiles)).first()[0] or [])
    )


def _in_range(column: str, start: int | None, end: int | None) -> Column:
    start_filter = F.lit(True) if start is None else F.col(column) >= start
    return start_filter if end is None else start_filter & (F.col(column) < end)
