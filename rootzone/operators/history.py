"""Trailing window aggregates over time series."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import any_value, array, col, explode, floor, isnotnull, when

from rootzone.functions.times import SECOND, to_seconds


def with_trailing_aggregates(
    bins: DataFrame,
    series: Sequence[str],
    time: str,
    lookback: timedelta,
    at: DataFrame | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add per-series aggregates over the trailing window ``[time - lookback, time)``.

    The frame is range-based, not row-based, so gaps in a series do not widen it. ``bins`` must
    have one row per series and time, so the time range bounds the size of each series.

    If ``at`` is given, only rows matching its series and times are computed and returned. Other
    rows still contribute to their windows. The ``aggregates`` must then ignore nulls, as
    ``avg`` and ``count`` of a column do.
    """
    lookback_seconds = lookback // SECOND
    row_time = col("_second")
    history_df = bins.withColumn("_second", to_seconds(col(time)))
    if at is None:
        trailing_window = (
            Window.partitionBy(*series)
            .orderBy(row_time)
            .rangeBetween(-lookback_seconds, -1)
        )
        window_exprs = {
            name: expr.over(trailing_window) for name, expr in aggregates.items()
        }
        return history_df.withColumns(window_exprs).drop("_second")

    # Bucket the range join by lookback: a window spans at most its row's period and the previous one.
    window_end = col("_end")
    value_cols = [name for name in bins.columns if name not in series]
    periods = explode(
        array(
            floor(window_end / lookback_seconds) - 1,
            floor(window_end / lookback_seconds),
        )
    )
    targets_df = at.select(*series, to_seconds(col(time)).alias("_end")).distinct()
    joined_df = (
        history_df.withColumn("_period", floor(row_time / lookback_seconds))
        .join(targets_df.withColumn("_period", periods), [*series, "_period"])
        .filter(row_time.between(window_end - lookback_seconds, window_end))
        .withColumns(
            {
                f"_own_{name}": when(row_time == window_end, col(name))
                for name in value_cols
            }
        )
        .withColumns(
            {name: when(row_time < window_end, col(name)) for name in value_cols}
        )
    )
    current_row_exprs = [
        any_value(f"_own_{name}", True).alias(f"_own_{name}") for name in value_cols
    ]
    return (
        joined_df.groupBy(*series, window_end)
        .agg(
            *current_row_exprs, *(expr.alias(name) for name, expr in aggregates.items())
        )
        .withColumnsRenamed({f"_own_{name}": name for name in value_cols})
        .filter(isnotnull(time))
        .select(*bins.columns, *aggregates)
    )
