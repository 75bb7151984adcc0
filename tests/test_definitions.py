"""Compare each query with its reference SQL on the sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from spendmart.catalog import QUERIES
from spendmart.definitions import load_sql_definition
from tests.support import assert_same_rows, run_sql_as_arrow

QUERIES_WITH_REFERENCE_SQL = [
    name for name, query in QUERIES.items() if load_sql_definition(query)
]


def normalized_column_types(table: pa.Table) -> dict[str, str]:
    """Map column names to types, ignoring precision because DuckDB widens sums more than Spark does.

    Integers and zero-scale decimals are treated as the same type.
    """

    def normalize_type(dtype: pa.DataType) -> str:
        is_integral = pa.types.is_integer(dtype) or (
            pa.types.is_decimal(dtype) and dtype.scale == 0
        )
        return (
            "whole"
            if is_integral
            else (
                "decimal"
                if pa.types.is_decimal(dtype)
                else str(dtype).removeprefix("large_")
            )
        )

    return {
        field.name: normalize_type(field.type)
        for field in table.schema
        if field.name != "order_line_key"
    }


@pytest.fixture(scope="module")
def folders(sample_dir, odd_dir, empty_dir):
    return {"sample": sample_dir, "odd": odd_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases concurrently, since a single query on tables this small leaves most cores idle."""

    def run_query(name: str, data: str) -> pa.Table:
        return QUERIES[name](spark, folders[data]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["data"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
@pytest.mark.parametrize("data", ["sample", "odd", "empty"])
def test_query_matches_reference_sql(results, folders, name, data):
    sql = load_sql_definition(QUERIES[name])
    actual = results[name, data].result()
    expected = run_sql_as_arrow(folders[data], sql)
    rows = actual.to_pylist()
    assert_same_rows(rows, expected.to_pylist(), ordered="\nORDER BY" in sql)
    assert normalized_column_types(actual) == normalized_column_types(expected)

    line_keys = [
        row["order_line_key"]
        for row in rows
        if "order_line_key" in row and row.get("status") != "waiting"
    ]
    assert len(set(line_keys) - {None}) == len(line_keys)
