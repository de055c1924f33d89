"""Min-max scaling to [-1, 1].

A *scaler* is a table with one row per scaled column: ``column_name``, ``min_value``, ``max_value``
and ``had_nulls``. Its size is independent of data volume, so it is applied as literals, which
avoids a join and also works on streaming DataFrames.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, try_divide

from rootzone.errors import RecipeError
from rootzone.operators.cleaning import is_numeric
from rootzone.workspace import literal_table

log = logging.getLogger(__name__)

SCALER_SCHEMA = (
    "column_name string, min_value double, max_value double, had_nulls boolean"
)


def fit_scaler(train_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's min and max, ignoring nulls, in one pass over the training data."""
    if non_numeric_cols := [name for name in columns if not is_numeric(train_df, name)]:
        raise RecipeError(f"Only numbers can be scaled, not {non_numeric_cols}")

    def build_stats_expr(name: str) -> Column:
        value = col(name).cast("double")
        return struct(lit(name), F.min(value), F.max(value), count(value) < count("*"))

    stats = train_df.agg(*map(build_stats_expr, columns)).first() if columns else []
    if cols_with_nulls := [name for name, _, _, had_nulls in stats if had_nulls]:
        log.info(
            "Columns with nulls in train, fitted without them: %s",
            ", ".join(cols_with_nulls),
        )
    return literal_table(train_df.sparkSession, stats, SCALER_SCHEMA)


def scale(df: DataFrame, scaler: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Map each column's training range to [-1, 1].

    Values are not clipped and nulls are preserved. A column whose range is missing or has zero
    width becomes null.
    """
    return df.withColumns(
        {
            name: 2 * try_divide(col(name) - low, high - low) - 1
            for name, (low, high) in _get_scaler_ranges(scaler, columns).items()
        }
    )


def unscale(df: DataFrame, scaler: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert scaled values, such as predictions, back to their original units."""
    return df.withColumns(
        {
            name: low + (col(name) + 1) * (high - low) / 2
            for name, (low, high) in _get_scaler_ranges(scaler, columns).items()
        }
    )


def _get_scaler_ranges(
    scaler: DataFrame, columns: Sequence[str]
) -> dict[str, list[Column]]:
    ranges = {
        row.column_name: (row.min_value, row.max_value) for row in scaler.collect()
    }
    return {
        name: [lit(bound).cast("double") for bound in ranges.get(name, (None, None))]
        for name in columns
    }
