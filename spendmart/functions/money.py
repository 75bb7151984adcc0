"""Amounts, ratios and averages in exact decimal arithmetic. Rounding is always HALF_UP (ties away from zero)."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
LINE_AMOUNT_TYPE = "decimal(12,2)"

_CENT = Decimal("0.01")


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def gross_amount(decimal_type: str = MONEY_TYPE) -> Column:
    """Return an order line's amount before discount; null on null input or overflow."""
    return F.expr("unit_price * quantity").try_cast(decimal_type)


def net_amount(decimal_type: str = MONEY_TYPE) -> Column:
    """Return an order line's amount after discount, rounded to the cent; null on null input or overflow."""
    return F.expr("unit_price * quantity * (1 - discount)").try_cast(decimal_type)


def has_storable_amounts() -> Column:
    """Check that an order line's gross and net amounts are non-null and fit in ``LINE_AMOUNT_TYPE``.

    No discount can overflow a line in the safe range, so nearly all rows short-circuit the expensive multiplications.
    """
    is_in_safe_range = F.expr(
        "unit_price BETWEEN 0 AND 50000 AND quantity BETWEEN 0 AND 10000 AND discount IS NOT NULL"
    )
    return is_in_safe_range | (
        gross_amount(LINE_AMOUNT_TYPE).isNotNull()
        & net_amount(LINE_AMOUNT_TYPE).isNotNull()
    )


def to_money(amount: Column | str) -> Column:
    """Cast ``amount`` to ``MONEY_TYPE``, the monetary type used in all reports."""
    return _to_column(amount).cast(MONEY_TYPE)


def to_money_or_zero(amount: Column | str) -> Column:
    """Cast ``amount`` to ``MONEY_TYPE``, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TYPE)


def to_cents(amount: Column | str) -> Column:
    """Convert ``amount`` to integer cents, which Spark sums and shuffles much faster than a wide decimal."""
    return (_to_column(amount) * 100).cast("bigint")


def from_cents(cents: Column | str) -> Column:
    """Convert ``cents`` to ``MONEY_TYPE``, replacing null with 0."""
    return to_money_or_zero(_to_column(cents) * F.lit(_CENT))


def sum_cents_as_money(cents: Column | str) -> Column:
    """Sum ``cents`` and convert the result to ``MONEY_TYPE``; 0 for empty or all-null input."""
    return from_cents(F.sum(cents))


def total(amount: Column | str) -> Column:
    """Sum ``amount``, which must have at most two decimal places, as ``MONEY_TYPE``; 0 for empty or all-null input."""
    return sum_cents_as_money(to_cents(amount))


def ratio(numerator: Column | str, denominator: Column | str, scale: int = 2) -> Column:
    """Divide two amounts or counts, rounding once to ``scale`` decimal places; null if the denominator is 0.

    Decimal division rounds its result, and double rounding can wrongly round up a value just below the midpoint.
    Integer division truncates instead, so one guard digit is enough to round correctly.
    """
    digits = scale + 1
    dividend = _to_column(numerator) * F.lit(Decimal(10**digits))
    truncated = F.call_function(
        "div", dividend, F.nullif(_to_column(denominator), F.lit(0))
    )
    return (truncated * F.lit(Decimal(1).scaleb(-digits))).cast(f"decimal(18,{scale})")


def percent(part: Column | str, whole: Column | str) -> Column:
    """Return ``part`` as a percentage of ``whole``, to 2 decimal places; null if ``whole`` is 0."""
    return ratio(_to_column(part) * 100, whole)


def positive_or_null(amount: Column | str) -> Column:
    """Return ``amount`` if positive, otherwise null. Use for ratios that are meaningless with a negative denominator."""
    return F.when(_to_column(amount) > 0, _to_column(amount))


def growth_percent(current: Column | str, prior: Column | str) -> Column:
    """Return the percentage change from ``prior`` to ``current``; null if ``prior`` is null or 0."""
    return percent(_to_column(current) - _to_column(prior), prior)
