from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from spendmart.plans.maintenance import find_unused_paths
from spendmart.session import (
    JOB_DEFAULTS,
    apply_job_defaults,
    entry_point,
    run_concurrently,
)
from spendmart.sources.tables import Sources
from spendmart.storage.scratch import (
    materialize,
    materialize_step,
    release,
    released_afterwards,
    get_shared_folder,
)
from spendmart.storage.table import ConcurrentWriteError, TableSpec
from spendmart.warehouse.store import Warehouse
from tests.support import collect_by_key, column

PRICES = TableSpec(
    "prices", "id bigint, price int, serial bigint", key=["id"], counter="serial"
)


@pytest.fixture
def prices(spark):
    return lambda price_by_id: spark.createDataFrame(
        [(*item, None) for item in price_by_id.items()], PRICES.columns
    )


def folder_of(rows) -> Path:
    return Path(rows.inputFiles()[0].removeprefix("file:")).parent


def read_prices(warehouse) -> dict:
    return collect_by_key(warehouse.read(PRICES), "id", "price")


def test_new_table_is_empty_with_declared_schema(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.read(PRICES)
    df = warehouse.table(PRICES).read()
    assert df.dtypes == [("id", "bigint"), ("price", "int"), ("serial", "bigint")]
    assert df.isEmpty()


def test_reads_have_snapshot_isolation(warehouse, prices):
    warehouse.table(PRICES).replace(prices({1: 10}))
    snapshot = warehouse.read(PRICES)
    warehouse.table(PRICES).replace(prices({2: 20}))
    assert collect_by_key(snapshot, "id", "price") == {1: 10}
    assert read_prices(warehouse) == {2: 20}


def test_failed_write_leaves_rows_and_commit_metadata_unchanged(warehouse, prices):
    warehouse.table(PRICES).replace(prices({1: 10}), load=1)
    failing_df = prices({2: 20}).withColumn(
        "price", F.raise_error(F.lit("lost executor"))
    )
    with pytest.raises(Exception, match="lost executor"):
        warehouse.table(PRICES).append(failing_df, load=2)
    assert read_prices(warehouse) == {1: 10}
    assert warehouse.table(PRICES).marks == {"load": 1}


def test_upserts_update_delete_and_reinsert_rows(warehouse, prices):
    table = warehouse.table(PRICES)
    for changes in (
        {1: 10, 2: 20, 3: 30, 9: None},
        {1: 11, 2: None},
        {3: None, 4: 40},
        {2: 22},
    ):
        table.upsert(prices(changes), removed=F.isnull("price"))
    table.append(prices({3: 33}))
    assert read_prices(warehouse) == {1: 11, 2: 22, 3: 33, 4: 40}


def test_upsert_does_not_rewrite_unaffected_files(spark, tmp_path, prices):
    warehouse = Warehouse(spark, tmp_path / "100% odd name")
    table = warehouse.table(PRICES)
    table.replace(prices({1: 10, 2: 20}))
    file_by_id = collect_by_key(
        table.read().select("id", "_metadata.file_name"), "id", "file_name"
    )
    table.append(prices({3: 30}))
    unaffected_dir = table.version.data[-1]
    for price in (11, 12):
        table.upsert(prices({1: price}), within=F.col("id") < 2)

    assert read_prices(warehouse) == {1: 12, 2: 20, 3: 30}
    assert unaffected_dir in table.version.data
    unused_names = {
        Path(path).name for path in find_unused_paths(spark, warehouse.folder)
    }
    assert file_by_id[1] in unused_names and file_by_id[2] not in unused_names


def test_compacted_table_is_readable_as_plain_parquet(spark, warehouse, prices):
    table = warehouse.table(PRICES)
    table.replace(prices({1: 10}), load=1)
    table.upsert(prices({1: 11}))
    table.append(prices({}))
    table.compact()
    assert collect_by_key(spark.read.parquet(*table.data_paths()), "id", "price") == {
        1: 11
    }
    assert table.marks == {"load": 1}

    unused_paths = list(find_unused_paths(spark, warehouse.folder))
    assert len(unused_paths) == 3 and all(Path(path).is_dir() for path in unused_paths)
    assert not set(unused_paths) & set(table.data_paths())


def test_identity_column_never_reuses_keys(warehouse, prices):
    warehouse.table(PRICES).replace(prices(dict.fromkeys(range(20), 1)))
    first_keys = column(warehouse.read(PRICES), "serial")
    warehouse.table(PRICES).replace(prices(dict.fromkeys(range(20), 2)))
    second_keys = column(warehouse.read(PRICES), "serial")
    assert len({*first_keys, *second_keys}) == 40
    assert 0 < first_keys[0] and first_keys[-1] < second_keys[0]


def test_staged_batches_publish_atomically_and_restart_identity_column(
    warehouse, prices
):
    warehouse.table(PRICES).replace(prices(dict.fromkeys(range(20), 1)))
    for batch in ({1: 10, 2: 20}, {3: 30}):
        warehouse.table(PRICES).stage(prices(batch).coalesce(1))
        assert len(read_prices(warehouse)) == 20
    warehouse.table(PRICES).publish_staged()
    warehouse.table(PRICES).append(prices({4: 40}).coalesce(1))
    assert collect_by_key(warehouse.read(PRICES), "id", "serial") == {
        1: 1,
        2: 2,
        3: 3,
        4: 4,
    }


def test_second_concurrent_writer_is_rejected(warehouse, prices):
    first_writer = warehouse.table(PRICES)
    second_writer = warehouse.table(PRICES)
    first_writer.replace(prices({1: 10}))
    with pytest.raises(ConcurrentWriteError):
        second_writer.replace(prices({2: 20}))
    assert read_prices(warehouse) == {1: 10}


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cleanup_deletes_only_intermediate_results(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "input"))
    input_df = spark.read.parquet(str(tmp_path / "input"))
    unscoped_df = materialize(spark.range(3))
    with released_afterwards():
        (scoped_df,) = run_concurrently(spark, lambda: materialize(input_df))
    paths = list(map(folder_of, (input_df, unscoped_df, scoped_df)))
    assert [path.exists() for path in paths] == [True, True, False]
    release(input_df, unscoped_df)
    assert [path.exists() for path in paths] == [True, False, False]


def test_materialize_step_releases_intermediates_and_keeps_result_until_scope_exit(
    spark,
):
    intermediates = []

    def step():
        intermediates.append(materialize(spark.range(3)))
        return intermediates[0].filter("id > 0")

    with released_afterwards():
        result = materialize_step(step)
        assert not folder_of(intermediates[0]).exists()
        assert column(result, "id") == [1, 2]
    assert not folder_of(result).exists()


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_job_defaults_do_not_override_user_config(spark):
    session, (overridden_key, *other_keys) = spark.newSession(), JOB_DEFAULTS
    session.conf.set(overridden_key, "false")
    apply_job_defaults(session)
    assert session.conf.get(overridden_key) == "false"
    assert all(session.conf.get(key) == JOB_DEFAULTS[key] for key in other_keys)


def test_only_entry_points_modify_session_config(spark, tmp_path):
    session = spark.newSession()
    key = next(iter(JOB_DEFAULTS))
    Warehouse(Sources(session, tmp_path).spark, tmp_path)
    assert session.conf.get(key, None) is None
    assert (
        entry_point(lambda job_session: job_session.conf.get(key))(session)
        == JOB_DEFAULTS[key]
    )


def test_concurrent_steps_finish_when_one_fails(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
