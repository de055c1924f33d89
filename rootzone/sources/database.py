"""Parallel reads from relational databases; see ``sqlite`` for file-based databases."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from rootzone.errors import SourceError


class Database(Protocol):
    """A relational database whose tables Spark can read in parallel."""

    def tables(self) -> list[str]:
        """Return the names of the available tables."""

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read every row of ``table`` exactly once."""

    def paths(self) -> list[str] | None:
        """Return the files to monitor for table changes, or None if there are none."""


@dataclass(frozen=True)
class JdbcDatabase:
    """A JDBC database. Spark handles filter pushdown and column pruning.

    ``keys`` maps each table to an integer partition column, whose range is split across
    ``readers`` connections. Rows with a null key are included.
    """

    url: str = field(repr=False)
    keys: Mapping[str, str]
    readers: int = 16
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def tables(self) -> list[str]:
        """Return the tables that have a configured partition column."""
        return list(self.keys)

    def paths(self) -> None:
        """Return None, since a database server's files cannot be monitored."""

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read every row of ``table``, with one partition per key range."""
        if table not in self.keys:
            raise SourceError(f"No key column is given for table {table}")
        key = self.keys[table]
        properties = dict(self.properties)
        bounds_query = f"(SELECT MIN({key}) AS low_key, MAX({key}) AS high_key FROM {table}) key_range"
        try:
            lower_bound, upper_bound = spark.read.jdbc(
                self.url, bounds_query, properties=properties
            ).first()
        except (Py4JJavaError, PySparkException) as error:
            raise SourceError(
                f"Cannot reach the database, or it has no table {table}"
            ) from error
        return spark.read.jdbc(
            self.url,
            table,
            key,
            int(lower_bound or 0),
            int(upper_bound or 0),
            self.readers,
            properties=properties,
        )
