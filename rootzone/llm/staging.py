"""Materialize intermediate results so long jobs survive executor loss and keep disk usage low."""

from collections.abc import Callable
from contextvars import copy_context
from functools import wraps

from pyspark.sql import DataFrame

from rootzone.operators.skew import get_shuffle_partitions, get_max_task_rows
from rootzone.workspace import materialize, staging_scope

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MIN_ROWS_PER_TASK = 128


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared directory and have Spark clean up its shuffle files.

    Shuffle cleanup is a session-level setting, so it also applies to concurrent queries on other
    threads. Their results stay correct, but a query that runs twice repeats its shuffle. If that
    matters, run those queries in a separate session.
    """
    conf = df.sparkSession.conf
    original_value = conf.get(SHUFFLE_CLEANUP_SETTING)
    if original_value == "true":
        return materialize(df)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, original_value)


def staged(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate ``step`` to materialize its result and then clean up its intermediate tables."""

    @wraps(step)
    def wrapper(*args, **kwargs) -> DataFrame:
        outer_context = copy_context()
        with staging_scope():
            return outer_context.run(stage, step(*args, **kwargs))

    return wrapper


def max_group_size(rows: DataFrame, most: int) -> int:
    """Return the group size limit for materialized ``rows``: rows per task, capped at ``most``."""
    spark = rows.sparkSession
    rows_per_task = max(
        MIN_ROWS_PER_TASK, rows.count() // get_shuffle_partitions(spark)
    )
    return max(1, min(rows_per_task, most, get_max_task_rows(spark)))
