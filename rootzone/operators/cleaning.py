"""Row-level cleaning: sentinel values, null filling, outliers and known corrections."""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnull,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from rootzone.errors import RecipeError
from rootzone.functions.logic import all_of
from rootzone.workspace import literal_table


def is_numeric(df: DataFrame, column: str) -> bool:
    """Return whether the column has a numeric type."""
    return isinstance(df.schema[column].dataType, NumericType)


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """Union the feeds by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), feeds)


def drop_sentinel_rows(
    df: DataFrame, columns: Sequence[str], sentinel: float
) -> DataFrame:
    """Drop rows in which any of ``columns`` is null or equals ``sentinel``."""
    return df.filter(all_of(col(name) != sentinel for name in columns))


def fill_nulls(df: DataFrame, fill_values: Mapping[str, str | float]) -> DataFrame:
    """Replace nulls with a constant for each column."""
    for name, value in fill_values.items():
        if isinstance(value, str) == is_numeric(df, name):
            raise RecipeError(f"{value!r} does not suit the type of {name}")
    return df.withColumns(
        {name: coalesce(name, lit(value)) for name, value in fill_values.items()}
    )


def missing_flag(column: str) -> str:
    """Return the name of the indicator that :func:`flag_missing` adds for ``column``."""
    return f"{column}_missing"


def flag_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a 0/1 missing indicator per column, so a model can tell imputed from measured values."""
    return df.withColumns(
        {missing_flag(name): isnull(name).cast("int") for name in columns}
    )


def nullify_below(df: DataFrame, column: str, min_value: float) -> DataFrame:
    """Set values strictly below ``min_value`` to null, without dropping their rows."""
    return df.withColumn(column, when(col(column) >= min_value, col(column)))


def apply_time_corrections(
    df: DataFrame, key: str, time: str, shifts: Mapping[int, timedelta]
) -> DataFrame:
    """Shift the timestamps of the records listed in ``shifts``. Unmatched keys are ignored.

    ``shifts`` is a parameter and does not grow with the data, so it is broadcast.
    """
    corrections_df = literal_table(
        df.sparkSession, shifts.items(), f"{key} bigint, _shift interval day to second"
    )
    corrected_time = coalesce(col(time) + col("_shift"), time)
    return (
        df.join(broadcast(corrections_df), key, "left")
        .withColumn(time, corrected_time)
        .select(df.columns)
    )


def keep_latest(df: DataFrame, keys: Sequence[str], version: Column) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``version``.

    Uses an aggregate instead of a window, so duplicates are reduced map-side before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), version).alias("_winner")
    )
    return latest_df.select(*keys, "_winner.*").select(df.columns)
