"""Source locations for a job, as configured in a recipe or on the command line."""

import operator
from collections.abc import Mapping
from dataclasses import dataclass, field, fields, replace
from functools import reduce
from typing import Self
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

from rootzone import files
from rootzone.errors import SourceError
from rootzone.options import Options
from rootzone.sources.catalog import Catalog
from rootzone.sources.database import JdbcDatabase
from rootzone.sources.deliveries import IRRIGATION_FILES, PROBE_FILES
from rootzone.sources.sqlite import SqliteDatabase

PATH_LISTS = ("databases", "probe_csv", "irrigation_csv")


@dataclass(frozen=True)
class Locations(Options):
    """Locations of the source databases and of the probe and irrigation CSV feeds.

    A database is a directory of ``<table>.parquet``, a snapshot, a SQLite file, a glob of SQLite
    files or a ``jdbc:`` URL. Tables in later databases take precedence. For a JDBC URL, ``keys``
    maps each table to read to the integer column used to partition the read.

    ``shared_tables`` lists the tables whose rows are replicated across SQLite files. With
    ``null_misfits``, text in a numeric SQLite column is read as null instead of failing the job.
    With ``quoted_line_breaks``, a quoted CSV cell may span multiple lines.
    """

    databases: tuple[str, ...] = ()
    keys: Mapping[str, str] = field(default_factory=dict)
    probe_csv: tuple[str, ...] = ()
    irrigation_csv: tuple[str, ...] = ()
    shared_tables: tuple[str, ...] = ()
    null_misfits: bool = False
    quoted_line_breaks: bool = False

    def overridden_by(self, other: Self) -> Self:
        """Return a copy with fields overridden by the truthy values in ``other``."""
        overrides = {f.name: getattr(other, f.name) for f in fields(other)}
        return replace(
            self, **{name: value for name, value in overrides.items() if value}
        )

    def without_secrets(self) -> Self:
        """Return a copy safe to save or display, redacting JDBC URLs as they may hold passwords."""
        redacted = [
            ":".join(d.split(":")[:2]) if _is_address(d) else d for d in self.databases
        ]
        return replace(self, databases=redacted)

    def open(self, spark: SparkSession) -> Catalog:
        """Return a catalog of all tables and files at these locations."""
        paths = {PROBE_FILES: self.probe_csv, IRRIGATION_FILES: self.irrigation_csv}
        feeds = {
            replace(f, quoted_line_breaks=self.quoted_line_breaks): paths[f]
            for f in paths
        }
        catalogs = (self._open_database(spark, database) for database in self.databases)
        return reduce(operator.or_, catalogs, Catalog.from_csv(spark, feeds))

    def _open_database(self, spark: SparkSession, database: str) -> Catalog:
        if _is_address(database):
            if not self.keys:
                raise SourceError(
                    "A database address needs the keys of the tables to read"
                )
            return Catalog.from_database(spark, JdbcDatabase(database, self.keys))
        matches = files.glob_paths(spark, files.without_wildcards(database))
        if any(matches.values()) or urlsplit(database).scheme not in ("", "file"):
            return Catalog.from_parquet(spark, database)
        path = database.removeprefix("file:")
        strict = not self.null_misfits
        sqlite = SqliteDatabase(
            path, keys=self.keys, shared=self.shared_tables, strict=strict
        )
        return Catalog.from_database(spark, sqlite)


def _is_address(database: str) -> bool:
    return database.startswith("jdbc:")
