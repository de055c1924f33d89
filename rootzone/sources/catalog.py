"""Access to a job's source tables by name, independent of their storage."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache, lru_cache, partial
from threading import Lock
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, to_json
from pyspark.sql.types import ArrayType, MapType, StructType

from rootzone import files
from rootzone.errors import SourceError
from rootzone.operators.cleaning import union_feeds
from rootzone.sources.csv_files import read_deliveries
from rootzone.sources.database import Database
from rootzone.sources.deliveries import CsvLayout
from rootzone.sources.outputs import MANIFEST, OutputFolder
from rootzone.sources.parquet_checks import require_stored_columns
from rootzone.sources.pushdown import (
    NOTHING,
    Need,
    get_scan_requirements,
    create_placeholder,
)
from rootzone.sources.schemas import (
    SCHEMAS,
    cast_to_schema,
    require_columns,
    get_schema_ddl,
    without_nan,
)
from rootzone.sources.sqlite import SqliteDatabase
from rootzone.workspace import run_concurrently, unscoped


@dataclass(frozen=True)
class Source:
    """A table's reader, which takes an optional declared schema, and its underlying files.

    ``paths`` is None if the storage cannot be monitored for changes. ``takes_need`` marks a source
    without Spark filter pushdown, whose reader takes the scan requirements as an extra argument.
    ``read_merged`` merges schemas when files can have different columns. ``carried`` lists
    passthrough columns to retain alongside the declared ones.
    """

    read: Callable[[str | None], DataFrame]
    paths: Sequence[str] | None = None
    takes_need: bool = False
    holds_nan: bool = True
    read_merged: Callable[[], DataFrame] | None = None
    carried: Sequence[str] = ()


class Catalog:
    """Named source tables, opened lazily.

    ``first | second`` merges two catalogs, with tables in ``second`` taking precedence.
    """

    def __init__(self, spark: SparkSession, sources: Mapping[str, Source]):
        self.spark = spark
        self._sources = dict(sources)

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> Self:
        """Create a catalog from every ``<table>.parquet`` file or subfolder in ``folder``.

        For a snapshot or an extract, use the tables of its current build.
        """
        names = files.list_names(spark, folder)
        tables = [
            name.removesuffix(".parquet") for name in names if name.endswith(".parquet")
        ]
        if not tables and MANIFEST in names:
            return cls.from_parquet(spark, OutputFolder(spark, folder).location())
        if not tables:
            raise SourceError(f"There are no Parquet tables in {folder}")
        return cls(
            spark,
            {t: _parquet_source(spark, t, f"{folder}/{t}.parquet") for t in tables},
        )

    @classmethod
    def from_database(cls, spark: SparkSession, database: Database) -> Self:
        """Create a catalog from a relational database's tables and views, each read in parallel."""
        paths = database.paths()

        def create_source(table: str) -> Source:
            if isinstance(database, SqliteDatabase):
                read = partial(database.read, spark, table)
                return Source(read, paths, takes_need=True, holds_nan=False)
            return Source(lambda _: database.read(spark, table), paths)

        return cls(spark, {table: create_source(table) for table in database.tables()})

    @classmethod
    def from_csv(
        cls, spark: SparkSession, feeds: Mapping[CsvLayout, Sequence[str]]
    ) -> Self:
        """Create a catalog with a ``csv_lines`` table from each feed's files, folders or globs."""
        paths = [path for feed_paths in feeds.values() for path in feed_paths]
        read_lock = Lock()

        @lru_cache(maxsize=1)
        def load_lines(fingerprint: str) -> DataFrame:
            with unscoped():
                return union_feeds(
                    *(
                        read_deliveries(spark, *feed)
                        for feed in feeds.items()
                        if feed[1]
                    )
                )

        def read(_: str | None) -> DataFrame:
            with read_lock:
                return load_lines(files.fingerprint(spark, paths))

        return cls(spark, {"csv_lines": Source(read, paths)} if paths else {})

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> Self:
        """Create a catalog from existing DataFrames, such as metastore tables."""

        def create_source(df: DataFrame) -> Source:
            return Source(lambda _: df)

        return cls(spark, {table: create_source(df) for table, df in frames.items()})

    def __or__(self, other: Self) -> Self:
        return type(self)(self.spark, self._sources | other._sources)

    def with_tables(self, **frames: DataFrame) -> Self:
        """Return a catalog with the given tables added or replaced."""
        return self | self.from_frames(self.spark, **frames)

    def with_fixed_deliveries(self) -> Self:
        """Return a catalog that lists its CSV files on first read and reuses that listing."""
        if (source := self._sources.get("csv_lines")) is None or source.takes_need:
            return self
        cached_source = replace(source, read=cache(source.read))
        return self | type(self)(self.spark, {"csv_lines": cached_source})

    def carrying(self, name: str, aliases: Mapping[str, str]) -> Self:
        """Return a catalog whose :meth:`table` passes undeclared columns through as ``aliases``.

        Their types are preserved, except that nested values are serialized to JSON to be sortable.
        """
        self.require([name])
        raw_df = self.all_columns(name)

        def to_sortable_column(column_name: str) -> Column:
            value = col("`" + column_name.replace("`", "``") + "`")
            is_nested = isinstance(
                raw_df.schema[column_name].dataType, ArrayType | MapType | StructType
            )
            return to_json(value) if is_nested else value

        df = raw_df.withColumns(
            {
                alias: to_sortable_column(column_name)
                for column_name, alias in aliases.items()
            }
        )
        source = Source(
            lambda _: df, self._sources[name].paths, carried=[*aliases.values()]
        )
        return self | type(self)(self.spark, {name: source})

    @property
    def names(self) -> list[str]:
        """The names of all tables."""
        return sorted(self._sources)

    @property
    def delivery_table(self) -> str:
        """The CSV delivery table: ``csv_lines`` for files on disk, else whole-file ``csv_files``."""
        return "csv_lines" if "csv_lines" in self._sources else "csv_files"

    def require(self, tables: Iterable[str]) -> None:
        """Validate that all ``tables`` exist and have all of their declared columns."""
        tables = list(tables)
        self._find(tables)
        run_concurrently(self.spark, *(partial(self._read, table) for table in tables))

    def table(self, name: str, extra: Sequence[str] = ()) -> DataFrame:
        """Read a table with its declared schema, if it has one, plus any ``extra`` measures."""
        if name not in SCHEMAS:
            return self.as_stored(name, keep_nan=False)
        (source,) = self._find([name])
        df = cast_to_schema(
            self._read(name, extra), name, extra, [*map(col, source.carried)]
        )
        return without_nan(df) if source.holds_nan else df

    def as_stored(self, name: str, keep_nan: bool = True) -> DataFrame:
        """Read a table with its stored columns, types and values."""
        (source,) = self._find([name])
        df = source.read(None)
        return without_nan(df) if source.holds_nan and not keep_nan else df

    def all_columns(self, name: str) -> DataFrame:
        """Read a table like :meth:`as_stored`, merging the schemas of all its files."""
        (source,) = self._find([name])
        return source.read_merged() if source.read_merged else source.read(None)

    def query(self, build: Callable[[Self], DataFrame]) -> DataFrame:
        """Return ``build(self)`` with filter pushdown and column pruning for database sources.

        ``build`` may be called twice, so it should only build a plan and not trigger any actions.
        """

        def with_reader(read: Callable[[str, str | None], DataFrame]) -> Self:
            overrides = {
                name: replace(source, read=partial(read, name), takes_need=False)
                for name, source in pushdown_sources.items()
            }
            return self | type(self)(self.spark, overrides)

        def read_placeholder(name: str, schema: str | None) -> DataFrame:
            return create_placeholder(
                self.spark, name, pushdown_sources[name].read(schema, NOTHING).schema
            )

        def read_with_pushdown(name: str, schema: str | None) -> DataFrame:
            return pushdown_sources[name].read(
                schema, scan_requirements.get(name, NOTHING)
            )

        pushdown_sources = {
            name: source for name, source in self._sources.items() if source.takes_need
        }
        if not pushdown_sources:
            return build(self)
        scan_requirements: dict[str, Need] = get_scan_requirements(
            build(with_reader(read_placeholder))
        )
        return build(with_reader(read_with_pushdown))

    def fingerprint(self, tables: Iterable[str]) -> str | None:
        """Return a fingerprint that changes with any of ``tables``, or None if one is untrackable."""
        paths = [source.paths for source in self._find(list(tables))]
        if None in paths:
            return None
        return files.fingerprint(
            self.spark,
            sorted({path for source_paths in paths for path in source_paths}),
        )

    def _find(self, tables: Sequence[str]) -> list[Source]:
        if missing := sorted(set(tables) - set(self._sources)):
            raise SourceError(f"Missing source tables: {', '.join(missing)}")
        return [self._sources[table] for table in tables]

    def _read(self, name: str, extra: Sequence[str] = ()) -> DataFrame:
        (source,) = self._find([name])
        if name not in SCHEMAS:
            return source.read(None)
        df = source.read(get_schema_ddl(name, extra))
        require_columns(df.schema, name)
        return df


def _parquet_source(spark: SparkSession, table: str, path: str) -> Source:
    check_stored_columns = cache(partial(require_stored_columns, spark, path, table))

    def read(schema: str | None) -> DataFrame:
        if schema:
            check_stored_columns()
        return spark.read.load(path, "parquet", schema)

    return Source(
        read, [path], read_merged=lambda: spark.read.parquet(path, mergeSchema=True)
    )
