"""Test helpers for writing source tables, comparing results and injecting job failures."""

import json
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from spendmart.catalog import Query
from spendmart.definitions import load_sql_definition, with_shared_ctes
from spendmart.sources.schemas import SOURCE_SCHEMAS
from spendmart.storage.files import Folder
from spendmart.storage.table import TableSpec
from spendmart.warehouse.store import Warehouse

_FOLDERS_TO_DELETE: set[str] = set()


def write_sources(folder: Path, **tables: list[dict]) -> str:
    """Write all source tables. Omitted tables are empty and omitted columns are null."""
    for table in SOURCE_SCHEMAS:
        name = table.removeprefix("src_")
        land_file(folder, name, tables.pop(name, []))
    assert not tables, f"There are no such tables: {list(tables)}"
    return str(folder)


def land_file(folder: Path | str, name: str, rows: list[dict]) -> None:
    """Atomically add a Parquet file to a source table, so a streaming reader never sees a partial file."""
    schema = _arrow_schema(f"src_{name}")
    assert {column for row in rows for column in row} <= set(schema.names)
    temp_file = Path(folder, f"src_{name}.parquet", "_draft")
    temp_file.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), temp_file)
    temp_file.rename(temp_file.with_name(f"{uuid.uuid4().hex}.parquet"))


def run_sql(folder: Path | str, sql: str) -> list[dict]:
    """Run ``sql`` with the shared CTEs in DuckDB against the source tables in ``folder`` and return the rows."""
    return run_sql_as_arrow(folder, sql).to_pylist()


def run_sql_as_arrow(folder: Path | str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in SOURCE_SCHEMAS:
            path = Path(folder, f"{table}.parquet")
            conn.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(conn.sql(with_shared_ctes(sql)))


def run_reference_query(query: Query, folder: Path | str) -> list[dict]:
    return run_sql(folder, load_sql_definition(query))


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def column(df: DataFrame, name: str) -> list:
    """Collect the values of one column, sorted with nulls first."""
    return sorted(
        (row[name] for row in collect_rows(df.select(name))), key=_nulls_first
    )


def collect_by_key(df: DataFrame, key: str, *values: str) -> dict:
    """Collect the ``values`` columns into a dict by ``key``, which must be unique. Multiple columns become a tuple."""
    rows = collect_rows(df)
    values_by_key = {
        row[key]: tuple(row[name] for name in values) if values[1:] else row[values[0]]
        for row in rows
    }
    assert len(values_by_key) == len(rows), f"{key} repeats"
    return values_by_key


def assert_same_rows(
    actual: DataFrame | list[dict],
    expected: DataFrame | list[dict],
    ordered: bool = False,
) -> None:
    """Assert that the rows match on the columns of ``expected``, with a rounding tolerance for floats only."""
    actual, expected = (
        collect_rows(rows) if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    columns = list((expected or actual or [{}])[0])
    actual, expected = (
        [{name: row[name] for name in columns} for row in rows]
        for rows in (actual, expected)
    )
    if not ordered:
        actual, expected = _sort_rows(actual), _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        approx_floats = {
            name: pytest.approx(value, rel=1e-9)
            for name, value in expected_row.items()
            if isinstance(value, float)
        }
        assert (
            actual_row == expected_row | approx_floats
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_greedy_set_cover(
    set_ids: list[int], memberships: set[tuple[int, int]]
) -> None:
    """Assert that ``set_ids`` cover every item, include no redundant set, and are a subset of the greedy solution."""
    selected = set(set_ids)
    coverage = Counter(item for item, set_id in memberships if set_id in selected)
    assert coverage.keys() == {item for item, _ in memberships}
    assert sorted(
        {
            set_id
            for item, set_id in memberships
            if set_id in selected and coverage[item] == 1
        }
    ) == sorted(set_ids)

    greedy_cover = set()
    while memberships:
        gains = Counter(set_id for _, set_id in memberships)
        best_set_id = max(sorted(gains), key=gains.get)
        covered = {item for item, set_id in memberships if set_id == best_set_id}
        memberships = {
            (item, set_id) for item, set_id in memberships if item not in covered
        }
        greedy_cover.add(best_set_id)
    assert selected <= greedy_cover


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name)
            if value is not None:
                spark.conf.set(name, value)


@contextmanager
def crash_before_commit(warehouse: Warehouse, spec: TableSpec) -> Iterator[None]:
    """Make the enclosed job fail after it writes rows for ``spec`` but before it commits them."""
    versions_dir = f"{warehouse.folder}/{spec.name}/versions"
    _FOLDERS_TO_DELETE.add(versions_dir)
    try:
        with pytest.raises(Exception, match="simulated crash"):
            yield
    finally:
        _FOLDERS_TO_DELETE.remove(versions_dir)


def write_or_crash(
    folder: Folder, name: str, text: str, write_new=Folder.write_new
) -> None:
    """Wrap :meth:`Folder.write_new` so that tests can inject commit failures."""
    if folder.path in _FOLDERS_TO_DELETE and json.loads(text)["number"] > 1:
        raise OSError("simulated crash")
    write_new(folder, name, text)


@cache
def _arrow_schema(table: str) -> pa.Schema:
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE TABLE layout ({SOURCE_SCHEMAS[table].replace('timestamp_ntz', 'timestamp')})"
        )
        return pa.table(conn.table("layout")).schema


def _sort_rows(rows: Iterable[dict]) -> list[dict]:
    return sorted(rows, key=lambda row: [_nulls_first(value) for value in row.values()])


def _nulls_first(value) -> tuple:
    return (value is not None, value)
