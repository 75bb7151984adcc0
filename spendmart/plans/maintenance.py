"""Warehouse maintenance tasks to run between loads."""

from collections.abc import Iterator

from pyspark.sql import SparkSession

from spendmart.sources.schemas import CHANGE_LOG_SCHEMAS
from spendmart.storage.files import Folder
from spendmart.storage.table import Table, get_latest_version
from spendmart.streaming.jobs import STREAM_JOBS
from spendmart.warehouse.history import HISTORIES
from spendmart.warehouse.intake import file_times_table
from spendmart.warehouse.schema import STAR_TABLES
from spendmart.warehouse.store import Warehouse
from spendmart.warehouse.versioned_fact import VERSIONED_FACT

_GROWING_TABLES = (
    *STAR_TABLES,
    VERSIONED_FACT,
    *(file_times_table(log, "changed_at") for log in CHANGE_LOG_SCHEMAS),
    *(
        file_times_table("src_orders", column)
        for column in ("received_at", "order_date")
    ),
    file_times_table("src_order_details", "received_at"),
    *(spec for history in HISTORIES for spec in (history.images, history.versions)),
    *(spec for job in STREAM_JOBS.values() for spec in job.tables),
)


def compact_warehouse(warehouse: Warehouse) -> None:
    """Compact every table that batches or merges have fragmented across folders. Not safe with concurrent writers."""
    for spec in _GROWING_TABLES:
        Table(warehouse.spark, warehouse.folder, spec).compact()


def find_unused_paths(spark: SparkSession, parent_folder: str) -> Iterator[str]:
    """Yield paths that old versions and failed writes left in a folder's tables. Delete them only between jobs."""
    parent = Folder(spark, parent_folder)
    for table in parent.names():
        if (version := get_latest_version(spark, f"{parent.path}/{table}")).number:
            used_paths = [name.split("/") for name in (*version.data, *version.staged)]
            yield from _walk_unused_paths(
                spark, f"{parent.path}/{table}/data", used_paths
            )


def _walk_unused_paths(
    spark: SparkSession, folder: str, used_paths: list[list[str]]
) -> Iterator[str]:
    for name in Folder(spark, folder).names():
        used_subpaths = [rest for first, *rest in used_paths if first == name]
        if not used_subpaths:
            yield f"{folder}/{name}"
        elif all(used_subpaths):
            yield from _walk_unused_paths(spark, f"{folder}/{name}", used_subpaths)
