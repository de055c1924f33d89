"""Atomic, exactly-once appends of streaming micro-batches to a set of tables."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rootzone import files
from rootzone.files import ManagedFolder
from rootzone.sources.outputs import TableWriter


class BatchLog:
    """A commit log with one folder per batch, visible once it has a marker in ``_committed``.

    Markers are named after their batch folders, so one listing finds every batch and a commit is a
    single operation on any store. Partial writes from an interrupted run have no marker and are
    never read.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._entries = f"{self.path}/_committed"

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        pattern = (
            f"{files.without_wildcards(self._entries)}/{_batch_prefix(batch_id)}-*"
        )
        return bool(files.glob_paths(self.spark, pattern))

    @contextmanager
    def appending(self, batch_id: int) -> Iterator[TableWriter]:
        """Yield a batch's writer and commit on success. Every batch must write the same tables."""
        folder = ManagedFolder(self.spark, self.path, _batch_prefix(batch_id))
        try:
            yield TableWriter(folder.path)
        except Exception:
            folder.remove()
            raise
        files.make_folder(self.spark, f"{self._entries}/{folder.name}")

    def read(self, table_name: str, schema: StructType | str) -> DataFrame:
        """Read the Parquet table ``table_name`` across all committed batches."""
        batches = files.list_names(self.spark, self._entries)
        folders = [
            files.without_wildcards(f"{self.path}/{batch}/{table_name}")
            for batch in batches
        ]
        return self.spark.read.schema(schema).parquet(*folders)


def _batch_prefix(batch_id: int) -> str:
    return f"batch-{batch_id:010}"
