"""Helpers for the missing-value markers used in the source data."""

from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from skytally.functions.columns import ColumnOrName, as_column

# The tracking service's marker for a missing code, and the collector's for a failed lookup.
NO_CODE = "N/A"
NOT_FOUND = "Null"

# All case variants of both markers; matching against these is cheaper than lower-casing each value.
_MARKER_CASE_VARIANTS = sorted(
    {
        "".join(chars)
        for marker in (NO_CODE, NOT_FOUND)
        for chars in product(*zip(marker.lower(), marker.upper()))
    }
)


def is_marker(text: ColumnOrName) -> Column:
    """Check whether `text` is a missing-value marker, ignoring case and without trimming. Null returns null."""
    return as_column(text).isin(_MARKER_CASE_VARIANTS)


def is_valid_code(text: ColumnOrName) -> Column:
    """Check that `text` is neither empty nor a missing-value marker. Null returns null."""
    return (as_column(text) != "") & ~is_marker(text)


def case_sensitive_key(text: ColumnOrName) -> Column:
    """Build a case-sensitive join key from a listing code. Missing codes become null so they never match."""
    return F.when(~as_column(text).isin("", NO_CODE), as_column(text))


def case_insensitive_key(text: ColumnOrName) -> Column:
    """Build a case-insensitive join key from a listing code. Missing codes become null so they never match."""
    return F.when(is_valid_code(text), F.lower(text))


def is_known_airline() -> Column:
    """Return true for flight-table rows whose airline lookup succeeded. The table stores names in lower case."""
    return F.col("airline_name") != NOT_FOUND.lower()
