"""A keyed Parquet table that supports batched inserts, updates and deletes."""

from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from typing import Any, Literal, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    day,
    isnull,
    lit,
    month,
    pmod,
    xxhash64,
    year,
    zeroifnull,
)
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from rootzone import files
from rootzone.errors import StorageError
from rootzone.files import ManagedFolder
from rootzone.operators.cleaning import keep_latest, union_feeds
from rootzone.operators.skew import join_null_safe, split_by_groups
from rootzone.sources.outputs import MANIFEST
from rootzone.workspace import materialize

_DELETED = "is_deleted"
_POSITION = "batch_position"
_PARTITION = "key_partition"
_PART = "rows"
_DEFAULT_PARTITION = "0"


@dataclass(frozen=True)
class Partitioning:
    """A partition spec on a ``column`` whose value never changes for a given key.

    Rows are partitioned by the column's ``month`` or ``day``, or by its ``hash`` into ``buckets``.
    """

    column: str
    by: Literal["month", "day", "hash"] = "month"
    buckets: int = 64

    def number(self) -> Column:
        """Return an expression for a row's numeric partition value, such as 201007."""
        if self.by == "hash":
            return pmod(xxhash64(self.column), lit(self.buckets))
        year_month = year(self.column) * 100 + month(self.column)
        return zeroifnull(
            year_month if self.by == "month" else year_month * 100 + day(self.column)
        )


class UpsertTable:
    """A merge-on-read table with one current row per key. Each partition is a base plus deltas.

    A batch writes only its changed rows to a new directory, and is committed when the manifest
    lists that directory. An interrupted batch therefore has no effect and can be retried.
    A partition is compacted into a new base once it spans ``max_parts`` directories. A batch never
    reads or rewrites unaffected partitions. Only one job may write to a table at a time.

    For bulk loads, ``entity`` can name a low-cardinality key column: the base rows of unchanged
    entities are then read without a shuffle. With ``regroup`` disabled, each task writes one file
    per partition without rebalancing first, which avoids a shuffle per batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        partitioning: Partitioning | None = None,
        max_parts: int = 32,
        entity: str | None = None,
        regroup: bool = True,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.partitioning = partitioning
        self.max_parts = max_parts
        self.entity = entity
        self.regroup = regroup
        self._written: dict[str, ManagedFolder] = {}

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open the existing table at ``path``. It can be read while another job writes to it."""
        manifest = files.read_json(spark, f"{path}/{MANIFEST}")
        if "partitions" not in manifest:
            raise StorageError(f"There is no keyed table at {path}")
        partitioning = manifest["partitioning"] and Partitioning(
            **manifest["partitioning"]
        )
        return cls(
            spark,
            path,
            StructType.fromJson(manifest["schema"]),
            manifest["keys"],
            partitioning,
        )

    @property
    def position(self) -> int | None:
        """The position of the last committed batch, or None for a new table."""
        return self._manifest()["position"]

    def has_applied(self, position: int) -> bool:
        """Return whether ``position`` is at or before the last committed position."""
        committed_position = self.position
        return committed_position is not None and position <= committed_position

    def read(self, partitions_of: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally pruned to the partitions found in ``partitions_of``."""
        partitions = self._manifest()["partitions"]
        if partitions and partitions_of is not None and self.partitioning:
            partition_values = (
                partitions_of.select(self.partitioning.number()).distinct().collect()
            )
            selected = {str(value) for (value,) in partition_values}
            partitions = {
                name: parts for name, parts in partitions.items() if name in selected
            }
        return self._current_rows(partitions)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows whose keys appear in ``keys_df``, which is evaluated twice."""
        return join_null_safe(
            self.read(partitions_of=keys_df), keys_df, self.keys, "left_semi"
        )

    def upsert(
        self,
        changes_df: DataFrame,
        position: int | None = None,
        deleted: DataFrame | None = None,
    ) -> None:
        """Upsert ``changes_df`` and delete the keys in ``deleted``. Keys must be unique across both.

        ``position`` must increase with each batch; a batch at or before the last committed position
        is skipped. A batch without a position is always applied.
        """
        manifest = self._manifest()
        if position is None:
            position = (manifest["position"] or 0) + 1
        elif self.has_applied(position):
            return
        partitions = manifest["partitions"]
        if partitions and deleted is not None:
            changes_df = union_feeds(
                changes_df, deleted.withColumn(_DELETED, lit(True))
            )
        part, affected = self._write_part(
            changes_df.withColumn(_POSITION, lit(position).cast("long"))
        )
        partitions |= {name: [*partitions.get(name, []), part] for name in affected}
        self._save_manifest(position, partitions)
        if to_compact := [
            name for name in affected if len(partitions[name]) >= self.max_parts
        ]:
            self.compact(to_compact)

    def compact(self, partition_names: Iterable[str] | None = None) -> None:
        """Compact the named partitions, or all partitions by default, into a new base.

        Directories written by this instance are deleted one compaction after they become obsolete,
        which gives in-flight readers time to finish.
        """
        for name in self._written.keys() - self._parts_in_use():
            self._written.pop(name).remove()
        partitions = self._manifest()["partitions"]
        to_compact = {
            name: partitions.pop(name) for name in list(partition_names or partitions)
        }
        part, written_partitions = self._write_part(self._current_rows(to_compact))
        self._save_manifest(
            self.position, partitions | {name: [part] for name in written_partitions}
        )

    def obsolete_folders(self) -> list[str]:
        """List unreferenced directories, for a retention job to clean up between runs."""
        return files.list_unused_folders(
            self.spark, self.path, _PART, self._parts_in_use()
        )

    def _current_rows(self, partitions: dict[str, list[str]]) -> DataFrame:
        if not partitions:
            return self.spark.createDataFrame([], self.schema).limit(0)
        df = self._scan([(name, parts[0]) for name, parts in partitions.items()])
        if delta_parts := [
            (name, part) for name, parts in partitions.items() for part in parts[1:]
        ]:
            changes_df = self._scan(delta_parts)
            unchanged_df = self._without(df, changes_df)
            if any(len(parts) > 2 for parts in partitions.values()):
                changes_df = keep_latest(changes_df, self.keys, col(_POSITION))
            df = union_feeds(unchanged_df, changes_df)
        return df.filter(isnull(_DELETED)).select(self.schema.names)

    def _without(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        if self.entity is None:
            return join_null_safe(base_df, changes_df, self.keys, "left_anti")
        entity_key = [self.entity]
        base_entities, changed_entities = (
            df.select(entity_key).distinct() for df in (base_df, changes_df)
        )
        common_entities = materialize(
            join_null_safe(base_entities, changed_entities, entity_key)
        )
        unaffected_df, affected_df = split_by_groups(
            base_df, common_entities, entity_key
        )
        _, matched_changes_df = split_by_groups(changes_df, common_entities, entity_key)
        return union_feeds(
            unaffected_df,
            join_null_safe(affected_df, matched_changes_df, self.keys, "left_anti"),
        )

    def _scan(self, partition_parts: list[tuple[str, str]]) -> DataFrame:
        metadata_fields = [
            StructField(_DELETED, BooleanType()),
            StructField(_POSITION, LongType()),
        ]
        paths = [
            f"{self.path}/{part}/{_PARTITION}={name}" for name, part in partition_parts
        ]
        return self.spark.read.schema(
            StructType([*self.schema, *metadata_fields])
        ).parquet(*paths)

    def _write_part(self, df: DataFrame) -> tuple[str, list[str]]:
        """Write ``df`` to a new directory and return its name and the partitions written."""
        part = ManagedFolder(self.spark, self.path, _PART)
        self._written[part.name] = part
        if self.partitioning:
            df = df.withColumn(_PARTITION, self.partitioning.number())
            df = df.hint("rebalance", _PARTITION) if self.regroup else df
            df.write.parquet(part.path, "append", _PARTITION)
        else:
            df.write.parquet(f"{part.path}/{_PARTITION}={_DEFAULT_PARTITION}")
        parsed_names = (
            name.partition("=") for name in files.list_names(self.spark, part.path)
        )
        return part.name, [
            value for column, _, value in parsed_names if column == _PARTITION
        ]

    def _parts_in_use(self) -> set[str]:
        return {
            part for parts in self._manifest()["partitions"].values() for part in parts
        }

    def _layout(self) -> dict[str, Any]:
        return {
            "keys": self.keys,
            "partitioning": self.partitioning and asdict(self.partitioning),
        }

    def _manifest(self) -> dict[str, Any]:
        manifest = files.read_json(self.spark, f"{self.path}/{MANIFEST}")
        if manifest and manifest | self._layout() != manifest:
            raise StorageError(f"The table at {self.path} has other keys or partitions")
        return manifest or {"position": None, "partitions": {}}

    def _save_manifest(
        self, position: int | None, partitions: dict[str, list[str]]
    ) -> None:
        state = {
            "position": position,
            "partitions": partitions,
            "schema": self.schema.jsonValue(),
        }
        files.write_json(self.spark, f"{self.path}/{MANIFEST}", self._layout() | state)
