"""Export a SQLite database as typed Parquet tables that are published together.

A snapshot directory can be used wherever a directory of tables is expected.
"""

import logging
import re
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    zeroifnull,
)

from rootzone.errors import SourceError
from rootzone.operators.cleaning import union_feeds
from rootzone.sources.outputs import OutputFolder, TableWriter
from rootzone.sources.sqlite import SqliteDatabase
from rootzone.sources.sqlite.shares import quoted
from rootzone.workspace import run_concurrently

log = logging.getLogger(__name__)


class Snapshot(OutputFolder):
    """A copy of every table and view, plus a quarantine table of type mismatches."""

    def publish(self, database: SqliteDatabase) -> None:
        """Replace the previous snapshot with a copy of ``database``, preserving numbers exactly.

        Text in a numeric column becomes null and is quarantined. Nothing is published if a copied
        table's row count differs from the source, if the database changes during the copy, or if
        another run has published to this location since this one started.
        """
        database, fingerprints = replace(database, strict=False), database.stamps()
        if not (tables := database.tables()):
            raise SourceError(f"The database {database.path} has no tables")
        with self.replacing() as writer:
            copy_jobs = (
                partial(self._copy, database, table, writer) for table in tables
            )
            writer.notes["rows"] = dict(
                zip(tables, run_concurrently(self.spark, *copy_jobs), strict=True)
            )
            writer.parquet(
                "quarantine",
                union_feeds(*(database.misfits(self.spark, t) for t in tables)),
            )
            if database.stamps() != fingerprints:
                raise SourceError(
                    f"The database {database.path} changed while it was being copied"
                )
        log.info(
            "Copied %s to %s: %s", database.path, self.location(), self.notes()["rows"]
        )

    def tables(self) -> list[str]:
        """Return the names of the copied tables and views."""
        return list(self.notes()["rows"])

    def table(self, name: str) -> DataFrame:
        """Read a table or view from the snapshot."""
        return self.read(_safe_folder_name(name))

    def quarantine(self) -> DataFrame:
        """Return the ``source``, ``column_name``, ``text`` and ``row`` of each quarantined cell."""
        return self.read("quarantine")

    def summary(self) -> DataFrame:
        """Return row, null and quarantine counts per written column, and its sum if numeric."""
        join_keys = ["source", "column_name"]
        quarantine_counts = self.quarantine().groupBy(join_keys).count()
        stats_df = union_feeds(*map(self._describe, self.tables())).join(
            quarantine_counts, join_keys, "left"
        )
        n_quarantined = zeroifnull("count").alias("n_quarantined")
        return stats_df.select(*join_keys, "n_rows", "n_null", n_quarantined, "total")

    def _copy(self, database: SqliteDatabase, table: str, writer: TableWriter) -> int:
        df = database.read(self.spark, table)
        folder = _safe_folder_name(table)
        writer.parquet(folder, df)
        n_copied = (
            self.spark.read.schema(df.schema)
            .parquet(f"{writer.folder}/{folder}")
            .count()
        )
        if n_copied != (n_source := database.count(self.spark, table)):
            raise SourceError(
                f"The database has {n_source} rows in {table}, but the copy {n_copied}"
            )
        return n_copied

    def _describe(self, table: str) -> DataFrame:
        df = self.table(table)
        sum_types = {"bigint": "decimal(38)", "double": "double"}
        column_stats = [
            struct(
                lit(table).alias("source"),
                lit(name).alias("column_name"),
                count("*").alias("n_rows"),
                count_if(isnull(quoted(name))).alias("n_null"),
                (
                    F.sum(col(quoted(name)).cast(sum_types[dtype]))
                    if dtype in sum_types
                    else lit(None)
                )
                .cast("double")
                .alias("total"),
            )
            for name, dtype in df.dtypes
        ]
        return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def _safe_folder_name(table: str) -> str:
    """Return a table's directory name, hex-encoding names that are not safe to use in a path."""
    is_path_safe = re.fullmatch(r"[A-Za-z]\w*", table)
    return f"{table if is_path_safe else 'table-' + table.encode().hex()}.parquet"
