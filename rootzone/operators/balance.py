"""A running balance clamped between zero and a fixed capacity (a bucket model)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
    struct,
)

from rootzone.functions.logic import clamp
from rootzone.functions.times import month_start


def bounded_running_balance(
    daily_df: DataFrame,
    series: Sequence[str],
    date_col: str,
    change: Column,
    capacity: float,
) -> DataFrame:
    """Compute a clamped running balance for each series in date order, starting from 0.

    ``daily_df`` must have one row per series and date. A row's ``balance`` is the previous
    ``level`` plus its ``change``, and its ``level`` is that balance clamped to ``[0, capacity]``.

    A window sum cannot express this, because clamping discards any overflow. However, a sequence
    of clamped additions composes into a single one: add their total, then clamp between the levels
    reached when starting from 0 and from ``capacity``. Each month is summarised this way, and the
    summaries give each month's opening level, so daily changes are only accumulated within a month.
    """
    min_level = lit(0.0)
    max_level = lit(float(capacity))

    def apply_changes(steps: Column, initial_level: Column) -> Column:
        return aggregate(
            steps,
            initial_level,
            lambda level, day: clamp(level + day.change, min_level, max_level),
        )

    steps = col("steps")
    monthly_df = (
        daily_df.select(*series, date_col, change.alias("change"))
        .groupBy(*series, month_start(col(date_col)).alias("month"))
        .agg(
            sort_array(collect_list(struct(date_col, "change"))).alias("steps"),
            F.sum("change").alias("total"),
        )
    )
    month_summary = struct(
        "total",
        apply_changes(steps, min_level).alias("low"),
        apply_changes(steps, max_level).alias("high"),
    )
    prior_months_window = (
        Window.partitionBy(*series)
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opening_level = aggregate(
        "earlier",
        min_level,
        lambda level, month: clamp(level + month.total, month.low, month.high),
    )
    previous_level = apply_changes(F.slice(steps, 1, col("n_before")), col("opening"))
    return (
        monthly_df.withColumn(
            "earlier", collect_list(month_summary).over(prior_months_window)
        )
        .select(*series, steps, opening_level.alias("opening"))
        .select("*", posexplode(steps).alias("n_before", "step"))
        .select(
            *series,
            f"step.{date_col}",
            (previous_level + col("step.change")).alias("balance"),
        )
        .withColumn("level", clamp(col("balance"), min_level, max_level))
    )
