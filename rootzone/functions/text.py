"""String expressions for parsing numbers and building keys."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    format_string,
    lit,
    nullif,
    substring_index,
    when,
)

_DECIMAL = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number, ignoring surrounding spaces. Invalid input returns null."""
    number = when(text.rlike(_DECIMAL), text.try_cast("double"))
    return nullif(nullif(number, lit(float("inf"))), lit(float("-inf")))


def whole_number_key(text: Column) -> Column:
    """Truncate a numeric key to an integer string, so that ``3.0`` matches ``3``."""
    number = parse_number(text)
    overflow_fallback = when(number.isNotNull(), format_string("%.0f", number))
    return coalesce(number.try_cast("long").cast("string"), overflow_fallback)


def composite_key(*columns: str) -> Column:
    """Concatenate columns with ``_``, representing nulls as the string ``null``."""
    parts = [coalesce(col(name).cast("string"), lit("null")) for name in columns]
    return concat_ws("_", *parts)


def id_suffix(identifier: Column) -> Column:
    """Return the substring after the last ``_``, or the whole string if there is none."""
    return substring_index(identifier, "_", -1)
