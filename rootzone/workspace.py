"""Scratch space on shared storage, for intermediate tables that a job reads more than once.

Intermediate tables are written as Parquet under ``spark.checkpoint.dir``. This truncates lineage,
tolerates executor loss, enables column pruning downstream, and gives Spark accurate size
statistics for choosing between broadcast and shuffle joins.
"""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rootzone.errors import StorageError
from rootzone.files import ManagedFolder

MAX_CONCURRENT_ACTIONS = 8

_staged_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "staged", default=None
)


def shared_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise StorageError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rootzone-"))
    return sc.getCheckpointDir()


def _create_scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    folder = ManagedFolder(spark, shared_root(spark), prefix)
    folder.remove_at_exit()
    return folder


def resolve_output_folder(spark: SparkSession, chosen: str | None = None) -> str:
    """Return ``chosen`` if given, otherwise a new scratch folder that is deleted on application exit."""
    return chosen or _create_scratch_folder(spark, "rootzone-output").path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and return a DataFrame that reads the stored result."""
    spark = df.sparkSession
    folder = _create_scratch_folder(spark, "rootzone-stage")
    if (scope_folders := _staged_folders.get()) is not None:
        scope_folders.append(folder)
    df.write.mode("append").parquet(folder.path)
    return spark.read.schema(df.schema).parquet(folder.path)


@contextmanager
def staging_scope() -> Iterator[None]:
    """Delete tables materialized inside the block when the block exits."""
    scope_folders: list[ManagedFolder] = []
    token = _staged_folders.set(scope_folders)
    try:
        yield
    finally:
        _staged_folders.reset(token)
        for folder in scope_folders:
            folder.remove()


@contextmanager
def unscoped() -> Iterator[None]:
    """Retain tables materialized inside the block until the application exits."""
    token = _staged_folders.set(None)
    try:
        yield
    finally:
        _staged_folders.reset(token)


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small local DataFrame that has size statistics and can be read without a Spark job."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def compute_aggregates(df: DataFrame, **agg_exprs: Column) -> dict[str, Any]:
    """Compute global aggregates over ``df`` and return them keyed by name."""
    return (
        df.agg(*(expr.alias(name) for name, expr in agg_exprs.items())).first().asDict()
    )


class ObservedMetrics:
    """Aggregate metrics that Spark collects during another action, using ``DataFrame.observe``.

    Use ``rows`` in place of the original DataFrame, and call ``result()`` after running an action on it.
    """

    def __init__(self, df: DataFrame, **agg_exprs: Column):
        self._df = df
        self._totals = agg_exprs
        self._observation = Observation()
        self.rows = df.observe(
            self._observation, *(expr.alias(name) for name, expr in agg_exprs.items())
        )

    def result(self) -> dict[str, Any]:
        """Return the metrics keyed by name."""
        try:
            return self._observation.get
        except Py4JJavaError:
            # Spark prunes the observation from the plan when it detects an empty result.
            return compute_aggregates(self._df, **self._totals)


def materialize_with_metrics(
    df: DataFrame, **agg_exprs: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` on ``df`` and compute ``agg_exprs`` in the same pass."""
    metrics = ObservedMetrics(df, **agg_exprs)
    return materialize(metrics.rows), metrics.result()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, so small jobs can use cores that a large job leaves idle."""
    thread_targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
        return [future.result() for future in futures]
