"""Tests for shuffle volume, storage layout and task sizing, which result checks on small tables can't cover."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from spendmart.quality.queries import reconcile_fact_load
from spendmart.reports.queries import spend_cube, supplier_spend_concentration
from spendmart.session import get_shuffle_partitions
from spendmart.sources.sizing import configure_task_sizing
from spendmart.sources.staging import write_extract
from spendmart.storage.table import TableSpec
from spendmart.warehouse.build import build_warehouse, load_dimensions
from spendmart.warehouse.incremental import load_batch
from spendmart.warehouse.schema import FACT_ORDER_LINES
from spendmart.warehouse.store import Warehouse
from tests.small_shop import day, make_line, order, make_shop_tables
from tests.support import (
    assert_same_rows,
    collect_by_key,
    run_reference_query,
    settings,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def written(monkeypatch) -> list[DataFrame]:
    """Capture the DataFrames written as Parquet during a test, in write order."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def record_write(writer: DataFrameWriter, path: str) -> None:
        written_dfs.append(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return written_dfs


@pytest.fixture
def shuffles(capsys):
    """Provide a function that returns the partitioning of each shuffle in a plan that includes all given columns."""

    def find_shuffles(df: DataFrame, *columns: str) -> list[str]:
        df.explain("formatted")
        exchanges = re.findall(
            r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: (.*)",
            capsys.readouterr().out,
        )
        return [
            partitioning
            for inputs, partitioning in exchanges
            if set(columns) <= set(re.findall(r"(\w+)#", inputs))
        ]

    return find_shuffles


def upsert_many_prices(spark, warehouse_dir) -> None:
    """Update, delete and insert rows across files of several thousand rows each, then verify the result."""
    layout = {"partition_by": ["shelf"], "cluster_by": ["shelf"], "sort_by": ["id"]}
    table = Warehouse(spark, warehouse_dir).table(
        TableSpec("prices", "id bigint, price int, shelf int", ["id"], **layout)
    )
    table.replace(spark.range(20_000).selectExpr("id", "1 AS price", "id % 2 AS shelf"))
    changes_df = spark.range(0, 21_000, 7).selectExpr(
        "id", "2 AS price", "id % 3 AS shelf"
    )
    with settings(spark, NO_BROADCAST):
        table.upsert(changes_df, removed=F.col("id") % 5 == 0)
    expected = {id: 1 for id in range(20_000) if id % 7} | {
        id: 2 for id in range(0, 21_000, 7) if id % 5
    }
    assert collect_by_key(table.read(), "id", "price") == expected


def test_upsert_shuffles_only_keys_of_unchanged_rows(
    spark, tmp_path, written, shuffles
):
    upsert_many_prices(spark, tmp_path / "100% odd name")
    (changes_partitioning,) = shuffles(written[-1], "price")
    assert "REBALANCE" in changes_partitioning


def test_upsert_is_correct_when_row_positions_exceed_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("spendmart.storage.places.MAX_BROADCAST_BLOCKS", 1)
    upsert_many_prices(spark, tmp_path)


def get_input_files(df: DataFrame) -> list[Path]:
    return [Path(file.removeprefix("file:")) for file in df.inputFiles()]


def get_compression_codecs(warehouse: Warehouse, spec: TableSpec) -> set[str]:
    """Overwrite the table with one row and return the Parquet compression codecs used."""
    warehouse.table(spec).replace(
        warehouse.spark.range(1).selectExpr(
            *(f"NULL {name}" for name in spec.schema.names)
        )
    )
    footers = map(pq.read_metadata, get_input_files(warehouse.read(spec)))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


@pytest.fixture
def outgrown_session(spark, odd_dir, monkeypatch):
    """Create a session with two shuffle partitions, and patch task sizing so the edge-case tables need five."""
    source_bytes = sum(
        file.stat().st_size for file in Path(odd_dir).glob("*/*.parquet")
    )
    monkeypatch.setattr(
        "spendmart.sources.sizing.SOURCE_BYTES_PER_PARTITION", source_bytes // 5 + 1
    )
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


def test_shuffle_partitions_scale_with_source_size_unless_overridden(
    outgrown_session, odd_dir, tmp_path
):
    def configure_partitions(source_dir) -> int:
        configure_task_sizing(outgrown_session, source_dir)
        return get_shuffle_partitions(outgrown_session)

    assert [
        configure_partitions(source_dir) for source_dir in (tmp_path, odd_dir, tmp_path)
    ] == [2, 5, 5]
    outgrown_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", "3"
    )
    assert configure_partitions(odd_dir) == 3


def test_cube_order_count_partitions_scale_with_source_size(
    outgrown_session, odd_dir, shuffles
):
    cube_df = spend_cube(outgrown_session, odd_dir)
    assert any(
        ", 5), REPARTITION_BY_NUM" in partitioning
        for partitioning in shuffles(cube_df, "order_id")
    )
    assert_same_rows(cube_df, run_reference_query(spend_cube, odd_dir))


def test_large_extract_limits_records_per_file(spark, tmp_path):
    write_extract(spark.range(600_000, numPartitions=1), str(tmp_path / "extract"))
    files = [
        file.read_text().splitlines() for file in (tmp_path / "extract").glob("*.csv")
    ]
    assert sorted(len(records) for _, *records in files) == [100_000, 250_000, 250_000]
    assert {header for header, *_ in files} == {"id"}


def test_fact_table_uses_zstd_compression(warehouse):
    assert get_compression_codecs(warehouse, FACT_ORDER_LINES) == {"ZSTD"}


def test_supplier_order_count_partitions_scale_with_source_size(
    outgrown_session, odd_dir, written, shuffles
):
    ranking_df = supplier_spend_concentration(outgrown_session, odd_dir)
    order_shuffles = shuffles(written[-1], "order_id")
    assert order_shuffles and all(
        ", 5), " in partitioning for partitioning in order_shuffles
    )
    assert_same_rows(
        ranking_df, run_reference_query(supplier_spend_concentration, odd_dir)
    )


def test_reconciliation_partitions_scale_with_source_size(
    outgrown_session, odd_dir, shuffles
):
    reconciliation_df = reconcile_fact_load(outgrown_session, odd_dir)
    line_shuffles = shuffles(reconciliation_df, "line_id")
    assert line_shuffles and all(
        ", 5), " in partitioning for partitioning in line_shuffles
    )
    assert_same_rows(
        reconciliation_df, run_reference_query(reconcile_fact_load, odd_dir)
    )


def assert_amounts_are_stored_but_never_shuffled(
    warehouse, written_df: DataFrame, shuffles
) -> None:
    derived_columns = ("order_id_dd", "gross_amount", "net_amount")
    assert shuffles(written_df, "unit_price")
    assert not any(shuffles(written_df, name) for name in derived_columns)
    assert collect_by_key(
        warehouse.read(FACT_ORDER_LINES), "line_id", *derived_columns
    ) == {7: (7, 2, 2)}


def test_full_load_computes_amounts_after_last_shuffle(
    small_shop, warehouse, written, shuffles
):
    build_warehouse(small_shop([order(7, 1, 2)]), warehouse)
    assert_amounts_are_stored_but_never_shuffled(warehouse, written[-1], shuffles)


def test_incremental_load_computes_amounts_after_last_shuffle(
    small_shop, warehouse, written, shuffles
):
    sources = small_shop([order(7, 1, 2)])
    load_dimensions(sources, warehouse)
    load_batch(sources, warehouse)
    assert_amounts_are_stored_but_never_shuffled(warehouse, written[-1], shuffles)


@pytest.fixture
def shuffled_rows(monkeypatch, capsys):
    """Provide a function that counts the rows with a given column shuffled so far by order line writes."""
    shuffle_stages = []
    original_write = DataFrameWriter.parquet

    def record_write(writer: DataFrameWriter, path: str) -> None:
        if "order_id" in writer._df.columns:
            writer._df.collect()
            writer._df.explain("formatted")
            plan = capsys.readouterr().out
            stage_outputs = dict(
                re.findall(r"\((\d+)\) ShuffleQueryStage\nOutput(.*)", plan)
            )
            row_counts = re.findall(
                r"ShuffleQueryStage \((\d+)\).*rowCount=([^)]+)", plan
            )
            shuffle_stages.extend(
                (re.findall(r"(\w+)#", stage_outputs[stage]), float(count))
                for stage, count in row_counts
            )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return lambda column: sum(
        count for columns, count in shuffle_stages if column in columns
    )


def test_incremental_load_selects_lines_and_orders_without_full_shuffle(
    spark, make_sources, warehouse, shuffled_rows
):
    orders = [
        order(id, 1, 2, received_at=day(1 if id < 198 else 9)) for id in range(400)
    ]
    details = [
        make_line(id, received_at=day(1 if id < 200 else 9)) for id in range(402)
    ]
    duplicates = [make_line(id, received_at=day(9)) for id in (0, 199)]
    sources = make_sources(
        **make_shop_tables(orders, order_details=details + duplicates)
    )
    load_dimensions(sources, warehouse)
    with settings(spark, NO_BROADCAST):
        for cutoff in (day(5), None):
            load_batch(sources, warehouse, cutoff)

    batches_by_line = collect_by_key(
        warehouse.read(FACT_ORDER_LINES),
        "line_id",
        "arrived_in_batch",
        "loaded_in_batch",
    )
    assert batches_by_line == {
        id: (1 if id < 200 else 2, 1 if id < 198 else 2) for id in range(400)
    }
    # Lines are shuffled by product, order and day. The second batch is also shuffled by ID,
    # because even its duplicates cannot be broadcast here.
    min_shuffled_rows = 3 * 400 + 200
    assert min_shuffled_rows <= shuffled_rows("quantity") < min_shuffled_rows + 50
    assert shuffled_rows("shipping_fee") == 0
