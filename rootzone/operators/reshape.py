"""Pivot from long format (one row per depth) to wide format (one column per depth)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, raise_error, when


def pivot_column_name(measure: str, level: object) -> str:
    """Return the column name that :func:`pivot_levels` uses for a measure at one level."""
    return f"{measure}_{level}"


def pivot_levels(
    df: DataFrame,
    index: Sequence[str],
    level_col: str,
    levels: Sequence,
    measures: Sequence[str],
    check: bool = True,
) -> DataFrame:
    """Pivot to one row per ``index``, with the mean of each measure at each of the ``levels``.

    A level missing from the data still gets its columns. Rows with a null in the index, or without
    any measure at these levels, are dropped. The remaining columns must not vary by level; they
    pass through the same aggregation to avoid a join afterwards. With ``check``, a column that
    varies within one ``index``, including null versus non-null, raises an error naming the column.
    """
    passthrough_cols = [
        name for name in df.columns if name not in (*index, level_col, *measures)
    ]
    pivot_aggs = [
        avg(when(col(level_col) == value, col(measure))).alias(
            pivot_column_name(measure, value)
        )
        for measure in measures
        for value in levels
    ]
    filtered_df = (
        df.filter(col(level_col).isin(*levels))
        .dropna(subset=list(index))
        .dropna(how="all", subset=list(measures))
    )
    if check:
        return filtered_df.groupBy(*index).agg(
            *pivot_aggs,
            *(_require_single_value(name, level_col) for name in passthrough_cols),
        )
    wide_df = filtered_df.groupBy(*index, *passthrough_cols).agg(*pivot_aggs)
    return wide_df.select(
        *(name for name in wide_df.columns if name not in passthrough_cols),
        *passthrough_cols,
    )


def _require_single_value(name: str, level_col: str) -> Column:
    is_constant = (count(name) == 0) | (count(name) == count("*")) & (
        F.min(name) == F.max(name)
    )
    error = raise_error(
        f"{name} varies by {level_col}: pivot it as a measure, or leave it out"
    )
    return when(is_constant, F.min(name)).otherwise(error).alias(name)
