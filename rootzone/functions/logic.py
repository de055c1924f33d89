"""General-purpose boolean and conditional column expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    greatest,
    least,
    lit,
    nanvl,
    when,
)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def first_match(rules: Mapping[str, Column], otherwise: str | None = None) -> Column:
    """Return the name of the first matching rule, or ``otherwise`` if none match."""
    (name, condition), *remaining_rules = rules.items()
    case_expr = when(condition, name)
    for name, condition in remaining_rules:
        case_expr = case_expr.when(condition, name)
    return case_expr.otherwise(otherwise)


def map_to_constant(key: Column, mapping: Mapping, default: object) -> Column:
    """Look up ``key`` in ``mapping``, falling back to ``default``. Intended for small mappings."""
    cases = [when(key == map_key, value) for map_key, value in mapping.items()]
    return coalesce(*cases, lit(default))


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null so it does not propagate through sum and max aggregations."""
    return nanvl(value, lit(None))


def clamp(value: Column, low: Column, high: Column) -> Column:
    """Clamp ``value`` to the range ``[low, high]``."""
    return least(high, greatest(low, value))


def with_pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown so downstream filters reuse ``value`` instead of recomputing it.

    Spark pushes a filter below a projection by inlining the projected expression, which repeats
    expensive parsing for every filter. A filter on a generator's output is never pushed below it.
    """
    return explode(array(value))
