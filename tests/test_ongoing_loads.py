"""Successive loads into the same warehouse must not overwrite or reprocess previously loaded data."""

import os
from pathlib import Path

import pytest
from spendmart.streaming.change_feeds import ProductUpsert
from spendmart.streaming.order_lines import FactLoad
from spendmart.warehouse.dimensions import insert_missing_rows
from spendmart.warehouse.incremental import load_batch
from spendmart.warehouse.queries import BATCH_CUTOFFS
from spendmart.warehouse.schema import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIMENSION_TABLES,
    FACT_ORDER_LINES,
    STAR_TABLES,
)
from tests.small_shop import make_change, day, make_line, order
from tests.support import assert_same_rows, collect_by_key, column, land_file

pytestmark = pytest.mark.usefixtures("side_by_side")


def stored_line_ids(warehouse) -> list[int]:
    return column(warehouse.read(FACT_ORDER_LINES), "line_id")


def versions(warehouse, specs) -> list:
    return [warehouse.table(spec).version for spec in specs]


def corrupt_files(sources, table_name: str) -> None:
    """Deliberately zero out a table's files so that reads fail, preserving file sizes and timestamps."""
    for file in Path(sources.folder, f"src_{table_name}.parquet").iterdir():
        original_stat = file.stat()
        file.write_bytes(bytes(original_stat.st_size))
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def land_tables(sources, **tables: list[dict]) -> None:
    for name, rows in tables.items():
        land_file(sources.folder, name, rows)
    sources.refresh()


def batch_load(sources, warehouse) -> None:
    insert_missing_rows(sources, warehouse)
    load_batch(sources, warehouse)


def stream_load(sources, warehouse) -> None:
    FactLoad(sources, warehouse).catch_up()


def test_fact_stream_reuses_dimension_rows_from_product_stream(small_shop, warehouse):
    changes = [
        make_change({"id": id, "supplier_ids": "1", "discontinued": 1}) for id in (1, 7)
    ]
    sources = small_shop(
        [order(1, 1, 2), order(2, 1, 2)], product_of={2: 7}, product_changes=changes
    )
    ProductUpsert(sources, warehouse).catch_up()
    products = warehouse.read(DIM_PRODUCT)
    assert collect_by_key(
        FactLoad(sources, warehouse).catch_up(), "line_id", "product_key"
    ) == {1: 1, 2: 2}
    assert_same_rows(warehouse.read(DIM_PRODUCT), products)


@pytest.mark.parametrize("load", [batch_load, stream_load])
def test_incremental_load_skips_processed_files_and_dimension_writes(
    small_shop, warehouse, load
):
    sources = small_shop([order(1, 1, 20)])
    for line_id in range(2, 12):
        land_tables(
            sources,
            order_details=[make_line(line_id, order_id=1, received_at=day(line_id))],
        )
    load(sources, warehouse)
    dimension_versions = versions(warehouse, DIMENSION_TABLES)

    for name in ("order_details", "suppliers", "products", "customers", "employees"):
        corrupt_files(sources, name)
    land_tables(
        sources,
        orders=[order(12, 3, 4, received_at=day(12))],
        order_details=[make_line(12, received_at=day(12))],
    )
    load(sources, warehouse)
    assert stored_line_ids(warehouse) == list(range(1, 13))
    assert versions(warehouse, DIMENSION_TABLES) == dimension_versions


def test_batch_loads_backdated_lines_and_deduplicates_redelivered_lines(
    small_shop, warehouse
):
    sources = small_shop([order(1, 9, 10)], product_of={2: 1})
    batch_load(sources, warehouse)
    redelivered = [make_line(1), make_line(2)]
    land_tables(
        sources,
        orders=[order(2, 3, 4)],
        order_details=[*redelivered, make_line(3, order_id=1)],
    )
    batch_load(sources, warehouse)
    assert collect_by_key(
        warehouse.read(FACT_ORDER_LINES), "line_id", "loaded_in_batch"
    ) == {1: 1, 2: 2, 3: 2}
