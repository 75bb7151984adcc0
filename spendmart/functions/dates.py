"""Date keys, fiscal periods and date/time literals, all independent of the session time zone."""

from collections.abc import Iterable
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(day: str) -> Column:
    """Convert the date column ``day`` to a YYYYMMDD integer key."""
    return F.expr(f"year({day}) * 10000 + month({day}) * 100 + day({day})")


def from_date_key(date_key: str) -> Column:
    """Convert the YYYYMMDD column ``date_key`` to a date."""
    return F.expr(
        f"make_date({date_key} div 10000, {date_key} div 100 % 100, {date_key} % 100)"
    )


def to_month_index(day: str) -> Column:
    """Return the number of months since year 0, so that consecutive months differ by one."""
    return F.expr(f"year({day}) * 12 + month({day}) - 1")


def from_month_index(month_index: str) -> Column:
    """Convert an index from :func:`to_month_index` to the first day of that month."""
    return F.expr(f"make_date({month_index} div 12, {month_index} % 12 + 1, 1)")


def fiscal_year(day: str, start_month: int) -> Column:
    """Return the fiscal year starting in ``start_month``, labelled by the calendar year in which it ends."""
    return F.year(_shift_to_fiscal_calendar(day, start_month))


def fiscal_quarter(day: str, start_month: int) -> Column:
    """Return the quarter (1 to 4) of the fiscal year starting in ``start_month``."""
    return F.quarter(_shift_to_fiscal_calendar(day, start_month))


def _shift_to_fiscal_calendar(day: str, start_month: int) -> Column:
    if not 1 <= start_month <= 12:
        raise ValueError(f"A fiscal year can't start in month {start_month}.")
    return F.add_months(day, (13 - start_month) % 12)


def day_literal(day: date | None) -> Column:
    """Return ``day`` as a date literal, or null for None."""
    return F.lit(day and day.isoformat()).cast("date")


def is_in_dates(column: str, dates: Iterable[date]) -> Column:
    """Check whether the date ``column`` is one of ``dates``.

    Spark pushes a long IN list down to Parquet as just its min and max, so a range predicate is added for each month.
    """
    literals_by_month = {}
    for day in sorted(dates):
        literals_by_month.setdefault(day.replace(day=1), []).append(f"DATE '{day}'")
    if not literals_by_month:
        return F.lit(False)
    ranges = " OR ".join(
        f"{column} >= {literals[0]} AND {column} <= {literals[-1]}"
        for literals in literals_by_month.values()
    )
    return F.expr(
        f"({ranges}) AND {column} IN ({', '.join(day for literals in literals_by_month.values() for day in literals)})"
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return ``timestamp`` as a ``timestamp_ntz`` literal, the type of all timestamps in the order system."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def now_literal() -> Column:
    """Return the current UTC time as a literal, captured at call time rather than at plan execution."""
    return timestamp_ntz_literal(datetime.now(UTC))
