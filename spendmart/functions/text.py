"""Parsing and normalization of names, phone numbers and a product's delimited supplier list."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MIN_PHONE_DIGITS = 7

# First and last name joined by a space; null if either is null.
FULL_NAME = "first_name || ' ' || last_name"


def split_supplier_ids() -> Column:
    """Split ``supplier_ids`` on semicolons or commas. Entries aren't trimmed."""
    return F.split("supplier_ids", "[;,]")


def first_supplier_id() -> Column:
    """Parse the first entry of ``supplier_ids`` as an id; null if it is invalid.

    Using this as a join key turns a list search into an equi-join, which Spark can hash partition.
    """
    return parse_canonical_id(
        F.substring_index(F.translate("supplier_ids", ";", ","), ",", 1)
    )


def parse_canonical_id(raw_id: Column) -> Column:
    """Parse ``raw_id`` as an integer in canonical form; null for values such as ``01``, `` 1`` or ``tbd``."""
    parsed_id = raw_id.try_cast("bigint")
    return F.when(parsed_id.cast("string") == raw_id, parsed_id)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A to Z only, so that the result is independent of locale and Unicode version."""
    return F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())


def normalize_company_name(name: Column | str) -> Column:
    """Lowercase ASCII letters and strip non-alphanumeric ASCII characters, leaving non-ASCII characters unchanged."""
    return F.regexp_replace(ascii_lower(name), r"[\p{ASCII}&&[^a-z0-9]]", "")


def normalize_phone(phone: Column | str) -> Column:
    """Strip non-digits from a phone number; null if fewer than ``MIN_PHONE_DIGITS`` digits remain."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.when(F.length(digits) >= MIN_PHONE_DIGITS, digits)
