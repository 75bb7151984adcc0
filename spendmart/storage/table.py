"""Versioned Parquet tables with atomic commits.

Plain Parquet directories can't be updated, and overwriting one exposes readers to partial data. Each write therefore
goes to its own directory, and a numbered JSON manifest then lists the directories and files that make up the table::

    <table>/data/write=00000007-3fa1c2/...
    <table>/versions/00000007.json

A failed job leaves the latest version intact. Each version also stores the writer's progress markers, so that data and
progress are committed together and a retried step can be detected. Files are never deleted: see
:func:`spendmart.plans.maintenance.find_unused_paths`. A table supports one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property
from itertools import accumulate, dropwhile
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendmart.operators.frames import create_empty_df
from spendmart.storage.files import Folder
from spendmart.storage.places import RowLocations, select_with_row_location
from spendmart.storage.scratch import materialize


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and file layout.

    ``key`` is the non-null primary key. ``counter`` names a surrogate key column: the table tracks its high-water
    mark and fills nulls with higher values on write, which are unique but not consecutive. Rows with the same
    ``cluster_by`` values are colocated in the same files, so that tasks don't each write a small file per partition.
    With ``range_by``, each file of a write contains one sorted range of those columns, which colocates nearby IDs.
    ``derived`` returns the columns computed from other columns of the row. They are evaluated in the write task,
    overriding any supplied values, so that they are never shuffled.
    """

    name: str
    columns: str
    key: Sequence[str] = ()
    counter: str | None = None
    partition_by: Sequence[str] = ()
    cluster_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    range_by: Sequence[str] = ()
    options: Mapping[str, str] = field(default_factory=dict)
    derived: Callable[[], dict[str, Column]] | None = None

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)


@dataclass(frozen=True)
class TableVersion:
    """The manifest of one table version. The ``staged`` directories replace ``data`` when they are published."""

    number: int = 0
    columns: str = ""
    data: list[str] = field(default_factory=list)
    highest_key: int = 0
    staged: list[str] = field(default_factory=list)
    highest_staged_key: int = 0
    marks: dict = field(default_factory=dict)


class ConcurrentWriteError(RuntimeError):
    """Another writer changed the table after this one opened it."""


class Table:
    """A snapshot of a table taken when it is opened, plus any writes made through this instance.

    Extra keyword arguments to the write methods are progress markers and can be any JSON-serializable value.
    """

    def __init__(self, spark: SparkSession, parent_dir: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.folder = f"{str(parent_dir).rstrip('/')}/{spec.name}"
        self.version = get_latest_version(spark, self.folder)

    @property
    def marks(self) -> dict:
        return self.version.marks

    @property
    def is_blank(self) -> bool:
        """True until rows have been written for the first time."""
        return not self.version.data

    def has_marks(self, **marks) -> bool:
        return all(
            self.marks.get(name) == value
            for name, value in _normalize_markers(marks).items()
        )

    def create_if_absent(self) -> "Table":
        if self.version.number == 0:
            self._commit({})
        return self

    def read(self) -> DataFrame:
        if self.version.number == 0:
            raise FileNotFoundError(f"There is no table at {self.folder}.")
        return self._read(self.version.data)

    def record(self, **marks) -> None:
        """Commit progress markers without changing any rows."""
        self._commit(marks)

    def replace(self, rows: DataFrame, **marks) -> None:
        """Overwrite the table with ``rows``."""
        self._add_to([], rows, marks)

    def append(self, rows: DataFrame, **marks) -> None:
        """Append ``rows``. Their keys must not already exist in the table."""
        self._add_to(self.version.data, rows, marks)

    def upsert(
        self,
        rows: DataFrame,
        removed: Column | None = None,
        within: Column | None = None,
        **marks,
    ) -> None:
        """Upsert ``rows``, which must be unique by key. Where ``removed`` is true, the key is deleted instead.

        Only files that contain a matching key are rewritten. ``within`` prunes the scan for those files, and must be
        true for every existing row that is to change. In a clustered table, the unchanged rows of those files are
        copied without a shuffle, because they are already clustered.
        """
        changes = rows.withColumn(
            "_removed", F.lit(False) if removed is None else removed
        )
        if self.is_blank:
            self.replace(changes.filter("NOT _removed"), **marks)
            return
        changes = materialize(self._conform(changes, "_removed"))
        target = self.read()
        key = list(self.spec.key)
        candidates = target if within is None else target.filter(within)
        if self.spec.cluster_by:
            locations = RowLocations(
                select_with_row_location(candidates, *key).join(
                    changes, key, "left_semi"
                )
            )
            stale_files = set(map(_relative_path_from_uri, locations.files_in(target)))
            skip_shuffle = locations.are_broadcast
            unchanged_rows = (
                locations.other_rows_in(self._read(sorted(stale_files)))
                if stale_files
                else self._read([])
            )
        else:
            matched_files = (
                candidates.select(*key, "_metadata.file_path")
                .join(changes, key, "left_semi")
                .select("file_path")
            )
            stale_files = {
                _relative_path_from_uri(uri)
                for (uri,) in matched_files.distinct().collect()
            }
            skip_shuffle = False
            unchanged_rows = self._read(sorted(stale_files)).join(
                changes, key, "left_anti"
            )
        retained_paths = _exclude_stale_files(
            stale_files,
            set(self.version.data),
            map(_relative_path_from_uri, target.inputFiles()),
        )
        upserts = changes.filter("NOT _removed").drop("_removed")
        if skip_shuffle:
            self._add_to(retained_paths, upserts, marks, clustered=unchanged_rows)
        else:
            self._add_to(retained_paths, unchanged_rows.unionByName(upserts), marks)

    def stage(self, rows: DataFrame, **marks) -> None:
        """Stage one batch of a full reload. It is not visible to readers until :meth:`publish_staged` is called.

        Surrogate keys restart with each reload. Every write task reserves a block of 2^33 keys, so nightly reloads
        of a very large table would otherwise exhaust the key space.
        """
        write_dir, max_key = self._write(rows, self.version.highest_staged_key)
        self._commit(
            marks, staged=[*self.version.staged, write_dir], highest_staged_key=max_key
        )

    def publish_staged(self, **marks) -> None:
        updates = {
            "data": self.version.staged,
            "highest_key": self.version.highest_staged_key,
        }
        self._commit(marks, **updates, staged=[], highest_staged_key=0)

    def compact(self) -> None:
        """Rewrite the table as a single well-clustered directory if it spans multiple data paths."""
        if len(self.version.data) > 1:
            self.replace(self.read())

    def data_paths(self) -> list[str]:
        """Return the paths from which external tools can read the table as plain Parquet."""
        return [f"{self.folder}/data/{path}" for path in self.version.data]

    def _conform(self, rows: DataFrame, *extra_columns: str) -> DataFrame:
        casts = (
            f"{column.name}::{column.dataType.simpleString()} AS {column.name}"
            for column in self.spec.schema
        )
        return rows.selectExpr(*casts, *extra_columns)

    def _add_to(
        self,
        retained_paths: list[str],
        rows: DataFrame,
        marks: dict,
        clustered: DataFrame | None = None,
    ) -> None:
        write_dir, max_key = self._write(rows, self.version.highest_key, clustered)
        self._commit(marks, data=[*retained_paths, write_dir], highest_key=max_key)

    def _write(
        self, rows: DataFrame, max_key: int, clustered: DataFrame | None = None
    ) -> tuple[str, int]:
        """Write a new directory, generating surrogate keys above ``max_key``. Return its name and the new maximum key.

        ``clustered`` contains additional rows from the table's own files, which don't need to be reclustered.
        """
        spec, rows = self.spec, self._conform(rows)
        write_dir = f"write={self.version.number + 1:08d}-{uuid.uuid4().hex[:8]}"
        if spec.range_by:
            rows = rows.repartitionByRange(*spec.range_by).sortWithinPartitions(
                *spec.range_by
            )
        if spec.cluster_by:
            # Unlike a plain repartition, rebalance splits a skewed clustering key across tasks according to its size.
            rows = rows.hint("rebalance", *spec.cluster_by)
        if clustered is not None:
            rows = rows.unionByName(clustered)
        if spec.sort_by:
            rows = rows.sortWithinPartitions(*spec.partition_by, *spec.sort_by)
        if spec.derived:
            rows = rows.withColumns(spec.derived())
        if spec.counter:
            # Generate keys in the write task, after the last shuffle, so that task retries can't create duplicates.
            generated_key = F.monotonically_increasing_id() + (max_key + 1)
            rows = rows.withColumn(
                spec.counter, F.coalesce(spec.counter, generated_key)
            )
        rows.write.options(**spec.options).partitionBy(*spec.partition_by).parquet(
            f"{self.folder}/data/{write_dir}"
        )
        if spec.counter:
            max_key = max(
                max_key,
                self._read([write_dir]).agg(F.max(spec.counter)).first()[0] or 0,
            )
        return write_dir, max_key

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.spec.schema)
        base_path = f"{self.folder}/data"
        reader = self.spark.read.schema(f"{self.spec.columns}, write string").option(
            "basePath", base_path
        )
        return reader.parquet(*(f"{base_path}/{path}" for path in paths)).selectExpr(
            *self.spec.schema.names
        )

    def _commit(self, marks: dict, **changes) -> None:
        version = replace(
            self.version,
            number=self.version.number + 1,
            columns=" ".join(self.spec.columns.split()),
            marks=self.marks | _normalize_markers(marks),
            **changes,
        )
        versions_dir = Folder(self.spark, f"{self.folder}/versions")
        try:
            versions_dir.write_new(
                _version_file_name(version.number),
                json.dumps(asdict(version), indent=1),
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.folder} has changed since it was opened."
            ) from error
        self.version = version


def get_latest_version(spark: SparkSession, table_dir: str) -> TableVersion:
    """Return the latest version. Numbers are consecutive, so exponential search finds it quickly in a long history."""
    versions_dir = Folder(spark, f"{table_dir}/versions")
    low, high = 0, 1
    while versions_dir.holds(_version_file_name(high)):
        low, high = high, high * 2
    while high - low > 1:
        mid = (low + high) // 2
        low, high = (
            (mid, high) if versions_dir.holds(_version_file_name(mid)) else (low, mid)
        )
    return (
        TableVersion(**json.loads(versions_dir.read_text(_version_file_name(low))))
        if low
        else TableVersion()
    )


def _exclude_stale_files(
    stale_files: set[str], paths: set[str], files: Iterable[str]
) -> list[str]:
    """Return paths that cover ``files`` except ``stale_files``. Only affected directories in ``paths`` are expanded."""
    stale_prefixes = {prefix for file in stale_files for prefix in _path_prefixes(file)}
    prefixes_per_file = (
        dropwhile(lambda prefix: prefix not in paths, _path_prefixes(file))
        for file in files
        if file not in stale_files
    )
    return sorted(
        {
            next(prefix for prefix in prefixes if prefix not in stale_prefixes)
            for prefixes in prefixes_per_file
        }
    )


def _path_prefixes(path: str) -> Iterable[str]:
    return accumulate(path.split("/"), "{}/{}".format)


def _relative_path_from_uri(file_address: str) -> str:
    return unquote(file_address[file_address.rindex("write=") :])


def _normalize_markers(marks: dict) -> dict:
    return json.loads(json.dumps(marks))


def _version_file_name(number: int) -> str:
    return f"{number:08d}.json"
