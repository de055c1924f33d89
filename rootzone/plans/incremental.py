"""Incremental probe tables that ingest new and late-arriving readings without a full rebuild."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct
from pyspark.sql.types import StructType

from rootzone.operators.cleaning import keep_latest, union_feeds
from rootzone.operators.skew import may_have_skewed_keys
from rootzone.operators.totals import RunningTotals
from rootzone.plans import oranges
from rootzone.sources.schemas import PROBE_COLUMNS
from rootzone.sources.upserts import Partitioning, UpsertTable
from rootzone.workspace import materialize


def upsert_totals(
    table: UpsertTable, totals: RunningTotals, batch: DataFrame, position: int
) -> None:
    """Merge a batch into the stored totals, upserting only the affected keys.

    A batch whose ``position`` has already been applied is skipped, so replays are idempotent.
    """
    if table.has_applied(position):
        return
    updates = totals.of(batch)
    if table.position is not None:
        updates = materialize(updates)
        updates = totals.combine(updates, table.lookup(updates))
    table.upsert(updates, position)


class ReadingTable:
    """Probe readings, deduplicated by tree and timestamp.

    File readings take precedence over database readings. Ties are broken by latest delivery, then
    by highest file name and row number. The result is independent of merge order.
    """

    SCHEMA = (
        "tree_id string, read_at timestamp_ntz, field_id string, treatment string, "
        f"{''.join(f'{name} double, ' for name in PROBE_COLUMNS)}"
        "feed string, file_name string, row_no bigint, delivered_at timestamp_ntz"
    )

    def __init__(self, spark: SparkSession, path: str):
        schema = StructType.fromDDL(self.SCHEMA)
        keys = ["tree_id", "read_at"]
        self._table = UpsertTable(
            spark,
            path,
            schema,
            keys,
            Partitioning("read_at"),
            entity="tree_id",
            regroup=False,
        )

    def merge(self, readings: DataFrame) -> None:
        """Upsert readings that are new or take precedence over the stored ones.

        Incoming readings are compared with stored rows for the same trees and months in a single
        shuffle. Their keys are evaluated more than once, so they should be cheap to compute.
        """
        table = self._table
        candidates = readings.select(*table.schema.names, lit(False).alias("is_stored"))
        if table.position is not None:
            tree_ids = materialize(readings.select("tree_id").distinct())
            stored = table.read(partitions_of=readings).join(
                tree_ids, "tree_id", "left_semi"
            )
            candidates = union_feeds(
                candidates, stored.withColumn("is_stored", lit(True))
            )
        if not may_have_skewed_keys(readings, table.keys):
            # Map-side deduplication sorts all rows, which is only worthwhile for skewed keys.
            candidates = candidates.repartition(*table.keys)
        precedence = struct(
            col("feed") == "csv", "delivered_at", "file_name", "row_no", "is_stored"
        )
        deduplicated = keep_latest(candidates, table.keys, precedence)
        table.upsert(deduplicated.filter(~col("is_stored")).drop("is_stored"))

    def read(self) -> DataFrame:
        """Return the current readings."""
        return self._table.read()


class DailyMeans:
    """Probe means per tree and day, loaded from a database feed with monotonically increasing ids."""

    def __init__(self, feed: DataFrame, path: str):
        self._feed = feed
        self._totals = RunningTotals(
            keys=("tree_id", "date"),
            counts={"n_readings": count("*")},
            means=PROBE_COLUMNS,
            maxima={"last_id": "id"},
        )
        schema = self._totals.of(self._readings(feed)).schema
        self._table = UpsertTable(
            feed.sparkSession, path, schema, self._totals.keys, Partitioning("date")
        )

    def pending_loads(self, n_batches: int) -> list[int]:
        """Split the pending id range into ``n_batches`` and return each inclusive upper bound."""
        min_id, max_id = self._unloaded().agg(F.min("id"), F.max("id")).first()
        if min_id is None:
            return []
        return [
            min_id + (max_id - min_id) * i // n_batches for i in range(1, n_batches + 1)
        ]

    def load_through(self, last_id: int) -> None:
        """Load pending rows through ``last_id``. Late-arriving rows update their day's means."""
        batch = self._unloaded().filter(col("id") <= last_id)
        upsert_totals(
            self._table, self._totals, self._readings(batch), position=last_id
        )

    def read(self) -> DataFrame:
        """Return the current daily means."""
        return self._table.read().select(self._totals.columns)

    def _unloaded(self) -> DataFrame:
        high_watermark = self._table.position
        return (
            self._feed
            if high_watermark is None
            else self._feed.filter(col("id") > high_watermark)
        )

    @staticmethod
    def _readings(raw: DataFrame) -> DataFrame:
        return oranges.align(oranges.filter_valid_probe_rows(raw))
