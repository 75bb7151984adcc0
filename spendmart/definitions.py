"""Reference SQL that defines the expected result of each query.

The SQL targets DuckDB and favours readability over scalability. No job runs it: it documents the business rules, and
the tests compare the Spark results against it. It is only in the source tree and is excluded from built packages.
"""

from collections.abc import Callable
from importlib.resources import files


def load_sql_definition(query: Callable) -> str | None:
    """Load the SQL for ``query`` from its package's ``sql`` directory, with the shared CTEs; None if there is no file."""
    package = query.__module__.rpartition(".")[0]
    sql_file = files(package) / "sql" / f"{query.__name__}.sql"
    return with_shared_ctes(sql_file.read_text("utf-8")) if sql_file.is_file() else None


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs, such as ``fact_lines``, to ``statement``."""
    shared_ctes_file = files("spendmart.warehouse") / "sql" / "shared_terms.sql"
    return f"{shared_ctes_file.read_text('utf-8')}SELECT * FROM (\n{statement}\n)"
