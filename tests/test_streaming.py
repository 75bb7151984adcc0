"""Each streaming job must match a single batch run, regardless of micro-batch boundaries or crash timing."""

from datetime import date, datetime

import pytest

from spendmart.quality.star_checks import dimension_keys
from spendmart.streaming import queries
from spendmart.streaming.base import StreamJob
from spendmart.streaming.change_feeds import ProductUpsert
from spendmart.streaming.jobs import STREAM_JOBS
from spendmart.streaming.matching import SEEN_ORDERS, OrderLineMatch
from spendmart.streaming.order_lines import (
    CustomerSegments,
    FactLoad,
    WeeklySupplierSpend,
)
from spendmart.warehouse.dimensions import (
    CUSTOMER,
    EMPLOYEE,
    PRODUCT,
    SHIPPER,
    SUPPLIER,
)
from spendmart.warehouse.fact import add_source_ids
from spendmart.warehouse.schema import DIMENSION_TABLES
from spendmart.warehouse.star import StoredStarSchema
from tests.odd_rows import make_edge_case_tables
from tests.small_shop import make_line, order
from tests.support import (
    assert_same_rows,
    collect_by_key,
    column,
    crash_before_commit,
    run_reference_query,
    land_file,
)

pytestmark = pytest.mark.usefixtures("side_by_side")

CRASH_POINTS = [
    pytest.param(job, spec, id=spec.name)
    for job in STREAM_JOBS.values()
    for spec in job.tables
]


def assert_matches_reference(job: StreamJob) -> None:
    dimensions = {
        FactLoad: (PRODUCT, CUSTOMER, EMPLOYEE, SUPPLIER, SHIPPER),
        ProductUpsert: (SUPPLIER,),
    }.get(type(job), ())
    expected = run_reference_query(
        getattr(queries, f"stream_{job.name}"), job.sources.folder
    )
    assert_same_rows(add_source_ids(job.result(), job.warehouse, *dimensions), expected)
    if isinstance(job, ProductUpsert):
        assert column(job.result(), "product_key") == list(range(1, len(expected) + 1))
    if isinstance(job, FactLoad):
        statuses = run_reference_query(
            queries.stream_waiting_fact_load, job.sources.folder
        )
        assert column(job.waiting(), "id") == sorted(
            row["line_id"] for row in statuses if row["status"] == "waiting"
        )


@pytest.mark.parametrize(("job_type", "table"), CRASH_POINTS)
def test_result_matches_reference_after_out_of_order_batches_and_crash(
    make_sources, warehouse, job_type, table
):
    tables = make_edge_case_tables()
    source_name = job_type.follows.removeprefix("src_")
    streamed_names = (
        [source_name, "orders"] if source_name == "order_details" else [source_name]
    )
    streamed_tables = {name: tables.pop(name) for name in streamed_names}
    sources = make_sources(**tables)

    def land_batch(batch_index: int) -> None:
        for name, rows in streamed_tables.items():
            land_file(sources.folder, name, rows[batch_index::3])
        sources.refresh()

    land_batch(0)
    job_type(sources, warehouse).catch_up()
    land_batch(1)
    with crash_before_commit(warehouse, table):
        job_type(sources, warehouse).catch_up()
    land_batch(2)
    job = job_type(sources, warehouse)
    job.catch_up()
    assert_matches_reference(job)


@pytest.mark.parametrize("job_type", [FactLoad, WeeklySupplierSpend, CustomerSegments])
def test_running_job_retains_lines_arriving_before_their_order_or_any_shipment(
    make_sources, warehouse, job_type
):
    tables = make_edge_case_tables()
    orders = tables.pop("orders")
    lines = tables.pop("order_details")
    job = job_type(make_sources(**tables), warehouse)
    query = job.start(every="100 milliseconds")
    try:
        for batch_index, is_shipped in enumerate([False, True]):
            land_file(
                job.sources.folder,
                "orders",
                [
                    order
                    for order in orders
                    if bool(order["shipped_date"]) == is_shipped
                ],
            )
            land_file(job.sources.folder, "order_details", lines[batch_index::2])
            query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_reference(job)


@pytest.mark.parametrize("job_type", [FactLoad, WeeklySupplierSpend, CustomerSegments])
def test_pending_line_is_processed_when_its_order_arrives_without_new_lines(
    small_shop, warehouse, job_type
):
    sources = small_shop([])
    land_file(sources.folder, "order_details", [make_line(1)])
    job = job_type(sources, warehouse)
    assert (job.catch_up().count(), job.waiting().count()) == (0, 1)
    land_file(sources.folder, "orders", [order(1, placed=1, shipped=2)])
    assert (job.catch_up().count(), job.waiting().count()) == (1, 0)


def test_job_with_lost_checkpoint_fails_instead_of_skipping_batches(
    odd_sources, warehouse
):
    job = WeeklySupplierSpend(odd_sources, warehouse)
    for table in job.open_tables():
        table.replace(table.read(), **{job.name: 5})
    with pytest.raises(Exception, match="ahead of the checkpoint"):
        job.catch_up()


def test_new_product_keeps_surrogate_key_when_earliest_change_arrives_late(
    make_sources, warehouse
):
    def make_product_change(id: int, day: int, name: str, discontinued: int) -> dict:
        values = {
            "product_name": name,
            "discontinued": discontinued,
            "supplier_ids": "1",
        }
        return {
            "change_id": day,
            "id": id,
            "changed_at": datetime(2024, 1, day),
        } | values

    sources = make_sources(
        suppliers=[{"id": 1}],
        products=[{"id": 5, "product_name": "known", "supplier_ids": "1"}],
        product_changes=[
            make_product_change(2, 9, "renamed", 1),
            make_product_change(5, 8, "renamed", 1),
        ],
    )
    key_by_id = collect_by_key(
        ProductUpsert(sources, warehouse).catch_up(), "product_id", "product_key"
    )
    assert key_by_id == {5: 1, 2: 2}
    land_file(
        sources.folder,
        "product_changes",
        [
            make_product_change(2, 1, "original", 0),
            make_product_change(5, 2, "original", 0),
        ],
    )
    products = ProductUpsert(sources, warehouse).catch_up()
    assert collect_by_key(
        products, "product_key", "product_id", "product_name", "discontinued"
    ) == {
        key_by_id[2]: (2, "original", 1),
        key_by_id[5]: (5, "known", 1),
    }
    for spec in DIMENSION_TABLES:
        warehouse.table(spec)
    assert dimension_keys(StoredStarSchema(warehouse)).filter("NOT passed").isEmpty()


def test_state_eviction_retains_orders_that_can_still_match(make_sources, warehouse):
    sources = make_sources(
        orders=[{"id": day, "received_at": datetime(2024, 1, day)} for day in (12, 13)]
    )
    job = OrderLineMatch(sources, warehouse)
    job.catch_up()
    job.forget(delivered_before=date(2024, 1, 20))
    assert column(warehouse.read(SEEN_ORDERS), "order_id") == [13]
    land_file(
        sources.folder,
        "order_details",
        [{"id": 1, "order_id": 13, "received_at": datetime(2024, 1, 20)}],
    )
    assert column(job.catch_up(), "line_id") == [1]
