"""Tests for idempotency and crash recovery of fact table loads."""

from contextlib import nullcontext
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from spendmart.warehouse import queries
from spendmart.warehouse.build import build_warehouse, load_dimensions
from spendmart.warehouse.held_lines import get_pending_lines
from spendmart.warehouse.incremental import BATCH_PENDING_LINES, load_batch
from spendmart.warehouse.schema import (
    DIM_PRODUCT,
    DIM_SUPPLIER,
    DIMENSION_TABLES,
    FACT_ORDER_LINES,
)
from tests.small_shop import day, order
from tests.support import (
    assert_same_rows,
    collect_by_key,
    column,
    crash_before_commit,
    run_reference_query,
)

pytestmark = pytest.mark.usefixtures("side_by_side")


def lines(warehouse):
    return warehouse.read(FACT_ORDER_LINES).drop("order_line_key")


def test_rebuild_preserves_dimension_keys_and_adds_no_duplicates(
    odd_sources, odd_warehouse, warehouse
):
    build_warehouse(odd_sources, warehouse)
    initial_dimensions = {spec.name: warehouse.read(spec) for spec in DIMENSION_TABLES}
    build_warehouse(odd_sources, warehouse)
    for spec in DIMENSION_TABLES:
        assert_same_rows(
            warehouse.read(spec), initial_dimensions[spec.name].drop("updated_at")
        )
    assert_same_rows(lines(warehouse), lines(odd_warehouse))


def test_interrupted_build_hides_partial_fact_table_and_resumes_without_reprocessing(
    odd_sources, odd_warehouse, warehouse
):
    with crash_before_commit(warehouse, DIM_PRODUCT):
        build_warehouse(odd_sources, warehouse, instalments=3)
    supplier_version = warehouse.table(DIM_SUPPLIER).version

    assert not build_warehouse(odd_sources, warehouse, instalments=3, stop_after=1)
    first_staged_chunk = warehouse.table(FACT_ORDER_LINES).version.staged
    with crash_before_commit(warehouse, FACT_ORDER_LINES):
        build_warehouse(odd_sources, warehouse)
    assert lines(warehouse).isEmpty()

    assert build_warehouse(odd_sources, warehouse)
    assert_same_rows(lines(warehouse), lines(odd_warehouse))
    assert warehouse.table(DIM_SUPPLIER).version == supplier_version
    assert warehouse.table(FACT_ORDER_LINES).version.data[:1] == first_staged_chunk


@pytest.mark.parametrize(
    "table", [FACT_ORDER_LINES, BATCH_PENDING_LINES], ids=lambda spec: spec.name
)
def test_batches_load_lines_exactly_once_despite_crashes_and_reruns(
    odd_sources, warehouse, table
):
    first_cutoff, second_cutoff = queries.BATCH_CUTOFFS
    load_dimensions(odd_sources, warehouse)
    load_batch(odd_sources, warehouse, first_cutoff)
    first_batch_df = warehouse.read(FACT_ORDER_LINES)
    with crash_before_commit(warehouse, table):
        load_batch(odd_sources, warehouse, second_cutoff)
    for cutoff in (second_cutoff, first_cutoff, second_cutoff, None, None):
        load_batch(odd_sources, warehouse, cutoff)

    fact_df = warehouse.read(FACT_ORDER_LINES).withColumn(
        "waited", F.expr("arrived_in_batch < loaded_in_batch")
    )
    assert_same_rows(
        fact_df, run_reference_query(queries.incremental_fact_load, odd_sources.folder)
    )
    assert_same_rows(fact_df.filter("loaded_in_batch = 1"), first_batch_df)
    batch_by_key = collect_by_key(fact_df, "order_line_key", "loaded_in_batch")
    assert [batch_by_key[key] for key in sorted(batch_by_key)] == sorted(
        batch_by_key.values()
    )


def test_line_is_pending_when_order_arrives_at_cutoff_or_max_timestamp(
    small_shop, warehouse
):
    arrival_times = [day(9) - datetime.resolution, day(9), datetime.max]
    sources = small_shop(
        [
            order(id, 1, 2, received_at=received_at)
            for id, received_at in enumerate(arrival_times)
        ]
    )
    load_dimensions(sources, warehouse)
    load_batch(sources, warehouse, received_before=day(9))
    assert column(get_pending_lines(warehouse.table(BATCH_PENDING_LINES)), "id") == [
        1,
        2,
    ]
    load_batch(sources, warehouse)
    assert collect_by_key(lines(warehouse), "line_id", "loaded_in_batch") == {
        0: 1,
        1: 2,
        2: 2,
    }
    assert get_pending_lines(warehouse.table(BATCH_PENDING_LINES)).isEmpty()


@pytest.mark.parametrize("crashes", [False, True])
def test_line_is_pending_until_later_shipment_extends_date_dimension(
    small_shop, warehouse, crashes
):
    orders = [order(1, 1, 2, received_at=day(2)), order(2, 5, None, received_at=day(5))]
    sources = small_shop(orders)
    load_dimensions(sources, warehouse)
    with crash_before_commit(warehouse, FACT_ORDER_LINES) if crashes else nullcontext():
        load_batch(sources, warehouse)
    assert column(lines(warehouse), "line_id") == ([] if crashes else [1])
    assert collect_by_key(
        get_pending_lines(warehouse.table(BATCH_PENDING_LINES)), "id", "waits_for"
    ) == {2: "calendar"}

    sources = small_shop(
        [*orders, order(3, 1, 9, received_at=day(9), customer_id=None)]
    )
    load_dimensions(sources, warehouse)
    load_batch(sources, warehouse)
    assert column(lines(warehouse), "line_id") == [1, 2]


def test_incremental_load_is_rejected_after_full_load(odd_sources, odd_warehouse):
    with pytest.raises(RuntimeError, match="would double lines"):
        load_batch(odd_sources, odd_warehouse)
