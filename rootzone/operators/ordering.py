"""Skew-aware row numbering and sorting that avoid shuffling a large group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    lit,
    md5,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    xxhash64,
)

from rootzone.operators.cleaning import union_feeds
from rootzone.operators.skew import find_skewed_groups, join_null_safe, split_by_groups
from rootzone.workspace import materialize


def position(keys: Sequence[str], order_by: Sequence[str]) -> Column:
    """Return the zero-based row number within each group, nulls first. For small groups only."""
    return (
        row_number().over(Window.partitionBy(*keys).orderBy(*order_by)).cast("long") - 1
    )


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add each row's :func:`position` as ``output_col``, for groups of any size.

    ``df`` is read more than once, so it should be cheap to compute.
    """
    non_skewed_df, numbered_dfs = number_skewed_groups(df, keys, order_by, output_col)
    return union_feeds(
        non_skewed_df.withColumn(output_col, position(keys, order_by)), *numbered_dfs
    )


def number_skewed_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the non-skewed rows unchanged, and the rows of any skewed groups with row numbers."""
    skewed_groups = find_skewed_groups(df, keys)
    if skewed_groups is None:
        return df, []
    non_skewed_df, skewed_df = split_by_groups(df, skewed_groups, keys)
    return non_skewed_df, [
        number_rows_by_range_partition(skewed_df, keys, order_by, output_col)
    ]


def get_first_row_candidates(
    df: DataFrame, keys: Sequence[str], time: str
) -> DataFrame:
    """Return the rows at each group's earliest ``time``, which must be non-null, without sorting.

    Rows are matched on a hash to keep the broadcast small, so a collision may include a later row.
    """
    earliest = df.groupBy(*dict.fromkeys(keys)).agg(F.min(time).alias("_time"))
    hashes = materialize(earliest.select(xxhash64(*keys, "_time").alias("_mark")))
    return df.join(hashes, xxhash64(*keys, time) == col("_mark"), "left_semi")


def number_rows_by_range_partition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Number the rows of very large groups using a distributed sort.

    A row's number is its index among its group's rows in its partition, plus the group's row count
    in earlier partitions. A unique ID lets the sort split even identical rows across partitions.
    IDs and positions are materialized before use, so recomputing a lost partition cannot change
    them.
    """
    with_ids_df = materialize(df.withColumn("_place", monotonically_increasing_id()))
    sorted_df = materialize(
        with_ids_df.orderBy(*keys, *order_by, "_place").withColumns(
            {"_block": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted_df.groupBy(*keys, "_block").agg(
        count("*").alias("_rows"), F.min("_place").alias("_first")
    )
    window = Window.partitionBy(*keys).orderBy("_block")
    rows_before = F.sum("_rows").over(window) - col("_rows")
    offsets = partition_stats.select(
        *keys, "_block", (rows_before - col("_first")).alias("_shift")
    )
    return (
        join_null_safe(sorted_df, materialize(offsets), [*keys, "_block"])
        .withColumn(output_col, col("_place") + col("_shift"))
        .drop("_block", "_place", "_shift")
    )


def assign_random_positions(
    df: DataFrame, keys: Sequence[str], member_col: str, seed: int, output_col: str
) -> DataFrame:
    """Number each group's distinct members in a pseudorandom order determined only by ``seed``."""
    members = df.select(*keys, member_col).distinct()
    members = members.withColumn("_draw", md5(concat_ws(":", lit(seed), member_col)))
    return number_rows(members, keys, ["_draw", member_col], output_col).drop("_draw")
