"""Gaps-and-islands operators: find runs of consecutive dates and sessionize readings."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, unix_date

from rootzone.functions.times import floor_time
from rootzone.operators.ordering import position


def find_consecutive_date_runs(
    df: DataFrame, series_keys: Sequence[str], date_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return one row per maximal run of consecutive dates. Dates must be unique per series."""
    return (
        df.withColumn("_run", unix_date(date_col) - position(series_keys, [date_col]))
        .groupBy(*series_keys, "_run")
        .agg(
            F.min(date_col).alias("start_date"),
            F.max(date_col).alias("end_date"),
            count("*").cast("int").alias("n_days"),
            *extra_aggs,
        )
        .drop("_run")
    )


def session_fragments(
    readings: DataFrame, entity: Sequence[str], time: str, gap: timedelta
) -> DataFrame:
    """Pre-aggregate readings into fragments with ``started_at``, ``ended_at`` and ``n_readings``.

    Readings in the same time bin of width ``gap`` always share a session, so :func:`merge_sessions`
    receives at most one row per entity and bin, regardless of the logger's sampling rate.
    """
    return (
        readings.groupBy(*entity, floor_time(col(time), gap).alias("_bin"))
        .agg(
            F.min(time).alias("started_at"),
            F.max(time).alias("ended_at"),
            count("*").alias("n_readings"),
        )
        .drop("_bin")
    )


def merge_sessions(
    fragments: DataFrame, entity: Sequence[str], gap: timedelta
) -> DataFrame:
    """Merge fragments or existing sessions that overlap or are at most ``gap`` apart."""
    window = Window.partitionBy(*entity).orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        fragments.withColumn("_opens", col("started_at") > max_previous_end + lit(gap))
        .withColumn("_session", count_if("_opens").over(window))
        .groupBy(*entity, "_session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_readings").alias("n_readings"),
        )
        .drop("_session")
    )
