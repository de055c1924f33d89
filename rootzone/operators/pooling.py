"""Harmonize and union datasets from different sources under a common schema."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from rootzone.columns import SERIES
from rootzone.operators.cleaning import flag_missing, union_feeds

# Minimum offset applied to the series codes of an added dataset.
MIN_CODE_OFFSET = 1000


def harmonize_columns(
    df: DataFrame, renames: Mapping[str, str], cols_to_flag: Sequence[str]
) -> DataFrame:
    """Rename columns, ignoring missing ones, and flag nulls in ``cols_to_flag`` without filling."""
    return flag_missing(df.withColumnsRenamed(dict(renames)), cols_to_flag)


def rename_state_columns(state: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Apply ``renames`` to the ``column_name`` values of a scaler or dictionary."""
    return state.replace(dict(renames), subset="column_name")


def compute_code_offset(dictionary: DataFrame) -> int:
    """Return an offset for other series codes that avoids collisions with ``dictionary``."""
    return max(MIN_CODE_OFFSET, dictionary.filter(col("column_name") == SERIES).count())


def offset_dictionary(dictionary: DataFrame, offset: int) -> DataFrame:
    """Add ``offset`` to the dictionary's series codes so that it decodes the shifted data."""
    code_offset = when(col("column_name") == SERIES, offset).otherwise(0)
    return dictionary.withColumn("code", col("code") + code_offset)


def union_with_tag(tag_col: str, dfs: Mapping[int, DataFrame]) -> DataFrame:
    """Union the DataFrames, storing each one's mapping key in ``tag_col``."""
    return union_feeds(
        *(df.withColumn(tag_col, lit(source_id)) for source_id, df in dfs.items())
    )
