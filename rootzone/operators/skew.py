"""Detect and handle skewed groups that are too large for a single task.

Sum, count, min and max are partially aggregated before the shuffle, so hot keys do not affect them.
Row numbering, exact medians and fan-out joins shuffle a whole group to one task. Those operators
use this module to detect skewed groups first, then process them with a different strategy.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, pmod, xxhash64

from rootzone.functions.logic import all_of
from rootzone.workspace import materialize

TASK_ROWS_SETTING = "spark.rootzone.taskRows"
GROUP_ROWS = "_group_rows"
SKEW_DETECTION_BUCKETS = 4_096
# Target rows per task when chained sorts and aggregations buffer several copies of each row.
CHAINED_TASK_ROWS = 500_000
DEFAULT_SHUFFLE_PARTITIONS = 200


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the per-task row limit for a single group. It affects query plans, never results."""
    return int(spark.conf.get(TASK_ROWS_SETTING, "100000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def compute_group_sizes(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return each group's keys, row count and any extra aggregates."""
    return df.groupBy(*keys).agg(count("*").alias(GROUP_ROWS), *extra_aggs)


def find_skewed_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys and sizes of groups exceeding :func:`get_max_task_rows`, or None."""
    skewed_groups = compute_group_sizes(df, keys).filter(
        col(GROUP_ROWS) > get_max_task_rows(df.sparkSession)
    )
    return None if skewed_groups.isEmpty() else materialize(skewed_groups)


def may_have_skewed_keys(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any key may be skewed, when cardinality is too high for per-key counts.

    Keys are hashed into a fixed number of buckets, where a hot key shows up as an oversized bucket.
    """
    buckets = df.select(
        pmod(xxhash64(*keys), lit(SKEW_DETECTION_BUCKETS)).alias("bucket")
    )
    excess = F.max(GROUP_ROWS) - F.sum(GROUP_ROWS) / SKEW_DETECTION_BUCKETS
    (max_excess,) = compute_group_sizes(buckets, ["bucket"]).agg(excess).first()
    return (max_excess or 0) > get_max_task_rows(df.sparkSession)


def get_top_skewed_groups(group_sizes: DataFrame) -> DataFrame | None:
    """Return the largest skewed groups, up to the shuffle partition count, or None if no skew.

    The limit keeps the result small for any input, and any skewed group it excludes is no larger
    than an average partition.
    """
    spark = group_sizes.sparkSession
    skewed_groups = group_sizes.filter(col(GROUP_ROWS) > get_max_task_rows(spark))
    top_groups = materialize(
        skewed_groups.orderBy(desc(GROUP_ROWS)).limit(get_shuffle_partitions(spark))
    )
    return None if top_groups.isEmpty() else top_groups


def split_by_groups(
    df: DataFrame, groups: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose keys are not in ``groups`` and rows whose keys are."""
    return (
        join_null_safe(df, groups, keys, "left_anti"),
        join_null_safe(df, groups, keys, "left_semi"),
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys`` with null-safe equality, matching how ``groupBy`` treats null keys."""
    right_aliases = {key: f"_other_{key}" for key in keys}
    condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def join_group_totals(
    rows: DataFrame, totals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join the per-group aggregates in ``totals`` back onto each row.

    AQE splits a skewed join key only if both sides come directly from a shuffle. A plain join would
    run in the aggregation's final stage; a null-safe join forces a new shuffle of the totals.
    """
    return join_null_safe(rows, totals, keys)


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions ahead of a fan-out operation.

    The count is explicit because AQE would otherwise coalesce partitions that still look small.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def repartition_by_row_count(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, sizing partitions for chained operations on about ``n_rows`` rows.

    Spark sizes tasks by compressed bytes, a poor estimate of the memory that such a chain needs.
    The count is capped at the larger of the session's shuffle partitions and Spark's default.
    """
    spark = df.sparkSession
    n_partitions = -(-n_rows // CHAINED_TASK_ROWS)
    if n_partitions <= min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    ):
        return df.repartition(*keys)
    max_partitions = max(get_shuffle_partitions(spark), DEFAULT_SHUFFLE_PARTITIONS)
    return df.repartition(min(n_partitions, max_partitions), *keys)
