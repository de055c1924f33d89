"""Spark jobs that split, profile and read the tables and views of a SQLite database."""

import glob
import logging
import sqlite3
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path
from threading import Lock

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count_if,
    explode,
    isnotnull,
    lit,
    map_from_arrays,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from rootzone.errors import SourceError
from rootzone.files import without_wildcards
from rootzone.sources.pushdown import EVERYTHING, Need
from rootzone.sources.sqlite import shares
from rootzone.sources.sqlite.columns import (
    CellType,
    StoredColumn,
    build_sql_predicate,
    cell_type_sql,
)
from rootzone.sources.sqlite.shares import (
    InputSplit,
    declared_columns,
    subdivide_split,
    quoted,
    table_names,
    deserialize_splits,
)
from rootzone.workspace import literal_table, materialize_with_metrics, unscoped

log = logging.getLogger(__name__)

FETCH_SIZE = 10_000
TYPE_MISMATCH_SCHEMA = "source string, column_name string, text string, row string"

_SPLIT_SCHEMA = "share binary, is_open boolean, fault string"


@dataclass(frozen=True)
class _TableProfile:
    """A table's cached splits and column types, valid while the fingerprints (``stamps``) match."""

    stamps: Mapping[str, tuple]
    shares: DataFrame
    columns: Sequence[StoredColumn]
    is_utf8: bool


@dataclass(frozen=True)
class SqliteDatabase:
    """A SQLite file, or a glob of files with the same schema, mounted on every executor.

    Each table is the union of its rows across all files. A ``shared`` table, such as a lookup
    table replicated in each file, is deduplicated. Each task reads a key range of about
    ``rows_per_task`` rows. The split key is detected automatically; ``keys`` can override it per
    table or view.

    Numbers are always preserved exactly (see ``columns``). Reading a column with type mismatches
    raises an error that includes an example. With ``strict`` disabled, they are read as null
    instead, and :meth:`misfits` lists them. The files are opened read-only and must not change
    while a job reads them.
    """

    path: str
    rows_per_task: int = 50_000
    keys: Mapping[str, str] = field(default_factory=dict)
    shared: Collection[str] = ()
    strict: bool = True
    _profiles: dict[str, _TableProfile] = field(
        default_factory=dict, init=False, repr=False
    )
    _locks: dict[str, Lock] = field(default_factory=dict, init=False, repr=False)

    def files(self) -> list[str]:
        """Return the absolute paths of the database files."""
        matches = [self.path] if Path(self.path).exists() else glob.glob(self.path)
        if not (
            db_files := [
                m for m in matches if not m.endswith(("-wal", "-shm", "-journal"))
            ]
        ):
            raise SourceError(f"There is no SQLite database at {self.path}")
        return sorted(str(Path(match).resolve()) for match in db_files)

    def stamps(self) -> dict[str, tuple]:
        """Return a fingerprint of each file for change detection."""
        return {file: shares.stamp(file) for file in self.files()}

    def paths(self) -> list[str]:
        """Return the paths of the database files and their write-ahead logs."""
        patterns = [without_wildcards(f"file:{file}") for file in self.files()]
        return [pattern + suffix for pattern in patterns for suffix in ("", "-wal")]

    def tables(self) -> list[str]:
        """Return the names of the tables and views."""
        with self._first_file() as connection:
            return table_names(connection)

    def division(self, spark: SparkSession, table: str) -> DataFrame:
        """Return the table's input splits, serialized in the ``share`` column."""
        return self._profile(spark, table).shares

    def read(
        self,
        spark: SparkSession,
        table: str,
        schema: str | None = None,
        pushdown: Need = EVERYTHING,
    ) -> DataFrame:
        """Read each row of a table or view once, applying ``pushdown`` in SQLite.

        If ``schema`` is given, other columns need not be fetched. Where it specifies an integer or
        a double, a value that cannot be represented as one is a type mismatch.
        """
        profile = self._profile(spark, table)
        target_schema = to_arrow_schema(StructType.fromDDL(schema)) if schema else ()
        target_types = {f.name.lower(): f.type for f in target_schema}
        columns = {
            c.name: c.narrowed_to(target_types.get(c.name.lower()))
            for c in profile.columns
        }
        required_names = [
            n
            for n in columns
            if pushdown.has(n) and (not schema or n.lower() in target_types)
        ]
        if mismatched_names := [
            name for name in required_names if columns[name].has_misfits
        ]:
            mismatches_df = _find_type_mismatches(
                profile.shares, table, [*columns.values()], mismatched_names
            )
            self._report(table, mismatches_df, mismatched_names)
        is_shared = table in self.shared
        projection = {
            pa.field(name, column.type): (
                column.value() if is_shared or name in required_names else None
            )
            for name, column in columns.items()
        }
        df = _fetch_splits(
            profile.shares,
            projection,
            *build_sql_predicate(pushdown.rows, columns, profile.is_utf8),
        )
        return df.distinct() if is_shared else df

    def misfits(self, spark: SparkSession, table: str) -> DataFrame:
        """Return each type mismatch's ``source``, ``column_name``, ``text`` and JSON ``row``."""
        profile = self._profile(spark, table)
        if not (
            mismatched_names := [
                column.name for column in profile.columns if column.has_misfits
            ]
        ):
            return literal_table(spark, [], TYPE_MISMATCH_SCHEMA)
        mismatches_df = _find_type_mismatches(
            profile.shares, table, profile.columns, mismatched_names
        )
        return mismatches_df.distinct() if table in self.shared else mismatches_df

    def count(self, spark: SparkSession, table: str) -> int:
        """Return the row count. Except for shared tables, SQLite counts without using split keys."""
        if table in self.shared:
            return self.read(spark, table).count()
        counts_df = _fetch_splits(
            self._whole_files(spark, table), {pa.field("n", pa.int64()): "count(*)"}
        )
        return counts_df.agg(F.sum("n")).first()[0]

    def _report(
        self, table: str, mismatches_df: DataFrame, column_names: Sequence[str]
    ) -> None:
        if not self.strict:
            log.warning(
                "Cells of %s that do not fit their type read as null in %s",
                table,
                column_names,
            )
            return
        example = mismatches_df.first()
        raise SourceError(
            f"Table {table} has cells that do not fit the types of {column_names}, such as"
            f" {example.text!r} in {example.column_name}. Take a snapshot, which quarantines them,"
            " or have them read as nulls."
        )

    @contextmanager
    def _first_file(self) -> Iterator[sqlite3.Connection]:
        try:
            with shares.connect(self.files()[0]) as connection:
                yield connection
        except sqlite3.DatabaseError as error:
            raise SourceError(
                f"Cannot read {self.path} as a SQLite database: {error}"
            ) from error

    def _whole_files(self, spark: SparkSession, table: str) -> DataFrame:
        split_key = (quoted(self.keys[table]),) if table in self.keys else ()
        file_splits = [
            (InputSplit(*file_info, table, split_key).packed(),)
            for file_info in self.stamps().items()
        ]
        return literal_table(spark, file_splits, "share binary")

    def _profile(self, spark: SparkSession, table: str) -> _TableProfile:
        with self._locks.setdefault(table, Lock()), unscoped():
            fingerprints = self.stamps()
            cached = self._profiles.get(table)
            if (
                cached
                and cached.stamps == fingerprints
                and cached.shares.sparkSession is spark
            ):
                return cached
            with self._first_file() as connection:
                if table not in (tables := table_names(connection)):
                    raise SourceError(
                        f"The database {self.path} has no table or view {table}"
                    )
                declared_types = declared_columns(connection, table)
                is_utf8 = connection.execute("PRAGMA encoding").fetchone() == ("UTF-8",)
            if table in self.keys and self.keys[table].lower() not in map(
                str.lower, declared_types
            ):
                raise SourceError(f"Table {table} has no key column {self.keys[table]}")
            file_splits_df = self._whole_files(spark, table)
            splits_df = _plan_splits(
                file_splits_df, self.rows_per_task, tables, set(declared_types)
            )
            cell_types = _collect_cell_types(splits_df, list(declared_types))
            columns = [
                StoredColumn.of(name, declared_types[name], cell_types[name])
                for name in declared_types
            ]
            self._profiles[table] = _TableProfile(
                fingerprints, splits_df, columns, is_utf8
            )
            return self._profiles[table]


def _plan_splits(
    file_splits_df: DataFrame, split_size: int, tables: list[str], columns: set[str]
) -> DataFrame:
    """Subdivide splits on the executors until all are final, checking that file schemas match."""

    def subdivide_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for split in deserialize_splits(batches):
            try:
                with split.connect() as connection:
                    schema_diff = set(table_names(connection)) ^ set(tables)
                    schema_diff = (
                        schema_diff
                        or declared_columns(connection, split.table).keys() ^ columns
                    )
                if schema_diff:
                    raise sqlite3.DatabaseError(
                        f"it differs from the first in {sorted(schema_diff)}"
                    )
                rows = [
                    (subsplit.packed(), is_pending, None)
                    for subsplit, is_pending in subdivide_split(split, split_size)
                ]
            except sqlite3.DatabaseError as error:
                rows = [
                    (None, False, f"Cannot read {split.table} in {split.file}: {error}")
                ]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(_SPLIT_SCHEMA)))
    is_pending = col("is_open")
    pending_df = file_splits_df
    final_df = file_splits_df.limit(0)
    n_final = 0
    while True:
        subsplits_df, metrics = materialize_with_metrics(
            pending_df.mapInArrow(subdivide_partition, _SPLIT_SCHEMA),
            fault=F.min("fault"),
            n_open=count_if(is_pending),
            n_done=count_if(~is_pending),
        )
        if metrics["fault"]:
            raise SourceError(metrics["fault"])
        final_df = final_df.union(subsplits_df.where(~is_pending).select("share"))
        n_final = n_final + metrics["n_done"]
        if not metrics["n_open"]:
            return final_df.repartition(n_final) if n_final > 1 else final_df
        pending_df = subsplits_df.where(is_pending).repartition(metrics["n_open"])


def _collect_cell_types(
    splits_df: DataFrame, column_names: Sequence[str]
) -> dict[str, CellType]:
    """Return the cell types in each column, fetching only one bitmask per column and split."""
    projection = {
        pa.field(name, pa.int64()): f"sum(DISTINCT {cell_type_sql(name)})"
        for name in column_names
    }
    bitmasks = (
        _fetch_splits(splits_df, projection)
        .agg(*(bit_or(quoted(name)) for name in column_names))
        .first()
    )
    return {
        name: CellType(bitmask or 0)
        for name, bitmask in zip(column_names, bitmasks, strict=True)
    }


def _fetch_splits(
    splits_df: DataFrame,
    projection: Mapping[pa.Field, str | None],
    condition: str = "1",
    params: Sequence = (),
) -> DataFrame:
    """Select ``projection`` from every split. Fields with no SQL expression are filled with null."""
    select_exprs = {f: expr for f, expr in projection.items() if expr}
    schema = pa.schema(list(projection))
    row_type = pa.struct(list(select_exprs) or [("none", pa.null())])
    select_list = ", ".join(select_exprs.values()) or "NULL"

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in deserialize_splits(batches):
            with split.connect() as connection:
                cursor = connection.execute(
                    *split.select(select_list, condition, params)
                )
                while rows := cursor.fetchmany(FETCH_SIZE):
                    struct_array = pa.array(rows, row_type)
                    columns = [
                        (
                            struct_array.field(f.name)
                            if f in select_exprs
                            else pa.nulls(len(rows), f.type)
                        )
                        for f in schema
                    ]
                    yield pa.record_batch(columns, schema)

    return splits_df.mapInArrow(read_partition, from_arrow_schema(schema))


def _find_type_mismatches(
    splits_df: DataFrame,
    table: str,
    columns: Sequence[StoredColumn],
    column_names: Sequence[str],
) -> DataFrame:
    """Return the type mismatches in the named columns. Valid rows are filtered out in SQLite."""
    mismatched_columns = [column for column in columns if column.name in column_names]
    projection = {
        pa.field(f"value{i}", c.type): c.value() for i, c in enumerate(columns)
    }
    projection |= {
        pa.field(f"text{i}", pa.string()): c.misfit_text()
        for i, c in enumerate(mismatched_columns)
    }
    row_struct = struct(
        *(col(f"value{i}").alias(c.name) for i, c in enumerate(columns))
    )
    raw_values = array(*(f"text{i}" for i in range(len(mismatched_columns))))
    values_by_column = map_from_arrays(
        lit([column.name for column in mismatched_columns]), raw_values
    )
    return (
        _fetch_splits(
            splits_df,
            projection,
            " OR ".join(column.is_misfit() for column in mismatched_columns),
        )
        .select(
            lit(table).alias("source"),
            explode(values_by_column).alias("column_name", "text"),
            to_json(row_struct, {"ignoreNullFields": "false"}).alias("row"),
        )
        .where(isnotnull("text"))
    )
