"""Intermediate results, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from spendmart.storage.files import Folder

# Parquet options for large datasets of IDs, timestamps and amounts: delta encoding and stronger compression.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

_run_folders: dict[str, Folder] = {}
_lock = threading.Lock()

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_materialized_in_scope: ContextVar[list[DataFrame]] = ContextVar("stored_in_block")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's scratch directory, which is deleted on exit."""
    return f"{_get_run_folder(spark).path}/{prefix}-{uuid.uuid4().hex}"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spendmart-"))
    return sc.getCheckpointDir()


def materialize(
    df: DataFrame, page_rows: int | None = None, compact: bool = False
) -> DataFrame:
    """Write ``df`` to scratch storage and return a DataFrame that reads it back.

    This truncates the lineage of iterative jobs and freezes nondeterministic values. Parquet is used instead of
    ``checkpoint()`` because it allows column pruning and gives the join planner accurate sizes. A small ``page_rows``
    (rows per page) also enables page skipping when a filter selects a narrow range of each file. If ``compact`` is
    true, the files are written with ``COMPACT_PARQUET_OPTIONS``.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "rows")
    options = {"parquet.page.row.count.limit": page_rows} if page_rows else {}
    df.write.options(**options, **(COMPACT_PARQUET_OPTIONS if compact else {})).parquet(
        path
    )
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized_df] = path.rpartition("/")[2]
    _materialized_in_scope.get([]).append(materialized_df)
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files of :func:`materialize` results that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        if dir_name := _materialized_paths.pop(df, None):
            _get_run_folder(df.sparkSession).remove(dir_name)


@contextmanager
def released_afterwards() -> Iterator[None]:
    """Release all DataFrames materialized in the block on exit, so long-running jobs don't exhaust scratch space."""
    token = _materialized_in_scope.set(materialized_dfs := [])
    try:
        yield
    finally:
        _materialized_in_scope.reset(token)
        release(*materialized_dfs)


def materialize_step(step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``step`` and release any intermediate DataFrames it materialized."""
    with released_afterwards():
        result = materialize(step())
        _materialized_in_scope.get().pop()
    _materialized_in_scope.get([]).append(result)
    return result


def _get_run_folder(spark: SparkSession) -> Folder:
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _run_folders:
            folder = Folder(
                spark, f"{get_shared_folder(spark)}/spendmart-{uuid.uuid4().hex}"
            )
            folder.create_for_this_run()
            _run_folders[app_id] = folder
    return _run_folders[app_id]
