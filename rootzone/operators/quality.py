"""Quality rules for whole series, and checks on keys and nulls.

The series rules take *counted days*: one row per series and date, with the number of source rows
behind it as ``n_rows`` (see ``joins.collapse_repeats``). The calendar then bounds the length of a
series, so a window over one is safe however often its records were repeated.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    datediff,
    inline,
    isnull,
    lag,
    lit,
    struct,
    when,
)

from rootzone.errors import DataQualityError
from rootzone.functions.logic import all_of, first_match
from rootzone.operators.joins import N_ROWS
from rootzone.workspace import materialize_with_metrics

log = logging.getLogger(__name__)

VERDICT = "verdict"
KEPT, BLACKOUT = "kept", "blackout"
VERDICTS = ("saturated", "empty", "short", "gapped", KEPT)
BLACKOUT_VERDICTS = (BLACKOUT, KEPT)

# Water potential, in kPa, at and below which a sensor has run out of its range.
SENSOR_LIMIT = -199.0
# The fewest rows that make a usable series.
MIN_ROWS = 20


@dataclass(frozen=True)
class SeriesQualityRules:
    """The four rules for a daily series, in the order in which they are applied.

    A series is ``saturated`` if any value is at or below ``limit``, ``empty`` if it has no value,
    ``short`` with fewer than ``min_rows`` rows, and ``gapped`` if a day is absent or repeated.
    """

    limit: float = SENSOR_LIMIT
    min_rows: int = MIN_ROWS

    def verdict(
        self,
        lowest: Column,
        n_rows: Column,
        n_days: Column,
        first: Column,
        last: Column,
    ) -> Column:
        """The first rule that a series with these totals fails, or ``kept``."""
        faults = {
            "saturated": lowest <= self.limit,
            "empty": lowest.isNull(),
            "short": n_rows < self.min_rows,
            "gapped": (n_rows != n_days) | (n_days != datediff(last, first) + 1),
        }
        return first_match(faults, otherwise=KEPT)


def _totals(date: str, value: str) -> list[Column]:
    return [F.min(value), F.sum(N_ROWS), F.count("*"), F.min(date), F.max(date)]


def _full_series_window(series: Sequence[str], date: str) -> WindowSpec:
    """The order does not change a total, but lets a time index share this window's sort."""
    in_order = Window.partitionBy(*series).orderBy(date)
    return in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def series_verdicts(
    days: DataFrame,
    series: Sequence[str],
    date: str,
    value: str,
    rules: SeriesQualityRules,
) -> DataFrame:
    """One row per series, with ``n_rows``, ``first_date``, ``last_date`` and its ``verdict``."""
    return days.groupBy(*series).agg(
        F.sum(N_ROWS).alias(N_ROWS),
        F.min(date).alias("first_date"),
        F.max(date).alias("last_date"),
        rules.verdict(*_totals(date, value)).alias(VERDICT),
    )


def with_verdict(
    days: DataFrame,
    series: Sequence[str],
    date: str,
    value: str,
    rules: SeriesQualityRules,
) -> DataFrame:
    """Give each row the ``verdict`` of its series. All four rules share one pass."""
    totals = [
        total.over(_full_series_window(series, date)) for total in _totals(date, value)
    ]
    return days.withColumn(VERDICT, rules.verdict(*totals))


def with_blackout_verdict(
    days: DataFrame, series: Sequence[str], date: str, flags: Sequence[str]
) -> DataFrame:
    """Set ``verdict`` to ``blackout`` throughout a series in which one row has every flag at 1."""
    dark = bool_or(all_of(col(flag) == 1 for flag in flags)).over(
        _full_series_window(series, date)
    )
    return days.withColumn(VERDICT, when(dark, BLACKOUT).otherwise(KEPT))


def filter_kept_rows(days: DataFrame) -> DataFrame:
    """The rows whose ``verdict`` is ``kept``."""
    return days.filter(col(VERDICT) == KEPT).drop(VERDICT, N_ROWS)


def find_irregular_intervals(
    days: DataFrame, series: Sequence[str], date: str
) -> DataFrame:
    """The steps between neighbouring rows of a series that are not exactly one day.

    A hole is one step from ``from_date`` to ``to_date``; a date held by k rows is k-1 steps of 0.
    """
    previous = lag(date).over(Window.partitionBy(*series).orderBy(date))
    steps = array(
        struct(
            col("_previous").alias("from_date"), lit(1).cast("long").alias("n_steps")
        ),
        struct(col(date).alias("from_date"), (col(N_ROWS) - 1).alias("n_steps")),
    )
    return (
        days.withColumn("_previous", previous)
        .select(*series, col(date).alias("to_date"), inline(steps))
        .withColumn("step_days", datediff("to_date", "from_date"))
        .filter((col("step_days") != 1) & (col("n_steps") > 0))
        .select(*series, "from_date", "to_date", "step_days", "n_steps")
    )


def repeated_keys(df: DataFrame, keys: Sequence[str], *details: Column) -> DataFrame:
    """The keys held by more than one row, with ``n_rows`` and any further aggregates."""
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias(N_ROWS), *details)
        .filter(col(N_ROWS) > 1)
    )


def null_counts(columns: Sequence[str]) -> dict[str, Column]:
    """For each column, the aggregate that counts its nulls."""
    return {name: count_if(isnull(name)) for name in columns}


def require_no_nulls(counts: Mapping[str, int]) -> None:
    """Fail if any of the evaluated :func:`null_counts` is above zero."""
    if holes := {name: count for name, count in counts.items() if count}:
        raise DataQualityError(f"Filled columns still hold nulls: {holes}")


@contextmanager
def rule_failures() -> Iterator[None]:
    """Report a rule that a task found broken, by ``raise_error``, as a data quality error."""
    try:
        yield
    except PySparkException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        raise DataQualityError(error.getMessageParameters()["errorMessage"]) from error


def report_violations(
    violations: DataFrame, what: str, strict: bool
) -> tuple[DataFrame, int]:
    """Store, count and log a table of violations. In strict mode, any violation is an error."""
    violations, totals = materialize_with_metrics(violations, count=F.count("*"))
    count = totals["count"]
    if count and strict:
        example = violations.first().asDict()
        raise DataQualityError(f"{count} {what}, such as {example}")
    log.log(logging.WARNING if count else logging.INFO, "%d %s", count, what)
    return violations, count
