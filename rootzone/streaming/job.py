"""Helpers for reading source tables as streams and writing streams to output tables."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from rootzone.errors import RootzoneError, SourceError
from rootzone.operators.totals import RunningTotals
from rootzone.plans.incremental import upsert_totals
from rootzone.sources.catalog import Catalog
from rootzone.sources.parquet_checks import (
    describe_schema_error,
    schema_with_sentinels,
    fail_on_sentinels,
)
from rootzone.sources.schemas import conform_to_schema
from rootzone.sources.upserts import Partitioning, UpsertTable
from rootzone.workspace import literal_table, resolve_output_folder, staging_scope

# Without a watermark, state is never evicted. RocksDB keeps it off-heap and checkpoints only
# each batch's changes. Values already set on the session take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Tables have few partitions, so a task can open a writer for each and avoid buffering and sorting.
APPEND_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch trigger settings. With an ``interval`` such as "5 minutes", a job runs indefinitely."""

    files_per_batch: int = 1_000
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


class StreamJob:
    """A streaming query whose output table and checkpoint are stored under ``output_dir/name``."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        name: str,
        pace: TriggerConfig,
    ):
        self.spark = spark
        self.catalog = Catalog.from_parquet(spark, data_dir)
        self._data_dir = data_dir
        self.folder = f"{resolve_output_folder(spark, output_dir)}/{name}"
        self._pace = pace

    def read(self, table_name: str) -> DataFrame:
        """Read a source table as a file stream with its declared schema.

        Existing files are validated up front; files that arrive later are validated on read.
        """
        self.catalog.require([table_name])
        # A file stream requires a directory or a glob; a glob also matches a single-file table.
        pattern = f"{self._data_dir}/{{{table_name}}}.parquet"
        reader = self.spark.readStream.format("parquet").schema(
            schema_with_sentinels(table_name)
        )
        raw_df = reader.load(pattern, maxFilesPerTrigger=self._pace.files_per_batch)
        return conform_to_schema(fail_on_sentinels(raw_df, table_name), table_name)

    def table(
        self,
        template_df: DataFrame,
        keys: Sequence[str],
        partitioning: Partitioning | None = None,
        name: str = "table",
    ) -> UpsertTable:
        """Return an upsert table in the job's folder with the schema of ``template_df``."""
        return UpsertTable(
            self.spark, f"{self.folder}/{name}", template_df.schema, keys, partitioning
        )

    def append(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Append each row to a Parquet table exactly once, and return the table."""
        path = f"{self.folder}/table"
        writer = df.writeStream.format("parquet").partitionBy(*partition_by)
        # The sink rereads the session config before each batch, so keep these set for the whole run.
        with _session_defaults(self.spark, APPEND_SETTINGS if partition_by else {}):
            self._run(writer.option("path", path))
        return self.spark.read.schema(df.schema).parquet(path)

    def upsert(
        self,
        aggregated_df: DataFrame,
        keys: Sequence[str],
        partitioning: Partitioning | None = None,
    ) -> DataFrame:
        """Upsert a streaming aggregate into a keyed table, writing only changed rows."""
        table = self.table(aggregated_df, keys, partitioning)

        def upsert_batch(changes_df: DataFrame, batch_id: int) -> None:
            if table.has_applied(batch_id):
                # Spark commits state as a batch is evaluated, so a replayed batch must be evaluated too.
                changes_df.write.format("noop").mode("append").save()
            table.upsert(changes_df, batch_id)

        self._run(
            aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
        )
        return table.read()

    def accumulate(
        self,
        df: DataFrame,
        totals: RunningTotals,
        dated_by: str,
        prepare: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    ) -> DataFrame:
        """Merge each micro-batch into a running totals table, with no separate state store.

        ``prepare`` receives each batch as a static DataFrame, so it can choose a plan based on its keys.
        """
        empty_df = literal_table(self.spark, [], df.schema.toDDL())
        table = self.table(
            totals.of(prepare(empty_df)), totals.keys, Partitioning(dated_by)
        )

        def accumulate_batch(batch_df: DataFrame, batch_id: int) -> None:
            upsert_totals(table, totals, prepare(batch_df), batch_id)

        self.each_batch(df, accumulate_batch)
        return table.read().select(totals.columns)

    def each_batch(
        self, df: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``handler`` on each micro-batch. The last batch may be replayed after a restart."""
        run_foreach_batch(df, handler, self.folder, self._pace)

    def _run(self, writer: DataStreamWriter) -> None:
        run_stream(self.spark, writer, self.folder, self._pace)


def run_foreach_batch(
    df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    folder: str,
    pace: TriggerConfig,
) -> None:
    """Run ``handler`` on each micro-batch, re-raising any ``RootzoneError`` from it unwrapped."""
    handler_errors: list[RootzoneError] = []

    def run_in_staging_scope(batch_df: DataFrame, batch_id: int) -> None:
        try:
            with staging_scope():
                handler(batch_df, batch_id)
        except RootzoneError as error:
            handler_errors.append(error)
            raise

    try:
        run_stream(
            df.sparkSession,
            df.writeStream.foreachBatch(run_in_staging_scope),
            folder,
            pace,
        )
    except StreamingQueryException:
        if handler_errors:
            raise handler_errors[0] from None
        raise


def run_stream(
    spark: SparkSession, writer: DataStreamWriter, folder: str, pace: TriggerConfig
) -> None:
    """Run a streaming query from its checkpoint in ``folder``. Schema errors name the invalid file."""
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    # A query copies the session config on start, so these can be unset afterwards.
    with _session_defaults(spark, STATE_SETTINGS):
        query = writer.trigger(**trigger).start(
            checkpointLocation=f"{folder}/checkpoint"
        )
    try:
        query.awaitTermination()
    except StreamingQueryException as error:
        if message := describe_schema_error(error):
            raise SourceError(message) from error
        raise
    finally:
        query.stop()


@contextmanager
def _session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
