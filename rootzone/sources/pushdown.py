"""Derive column pruning and predicate pushdown for source tables from Spark's planner.

Spark computes these for its built-in file sources. A query is therefore first planned against
*placeholders* (Parquet tables with no files), whose scans expose the required columns and filters.

A Python data source would get no column pruning. It also reuses the last planned scan's filters for
every use of its DataFrame, which silently drops rows when a table is referenced twice.
"""

from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_SOURCE_TABLE_KEY = "stands_for"


@dataclass(frozen=True)
class Filter:
    """A Spark data source filter, such as ``EqualTo`` on a column or ``Or`` over child filters."""

    kind: str
    column: str | None = None
    values: tuple = ()
    parts: tuple["Filter", ...] = ()


@dataclass(frozen=True)
class Need:
    """The columns and rows a reader must return. It may skip other rows and null other columns."""

    columns: Collection[str] | None = None
    rows: Filter = Filter("And")

    def has(self, column: str) -> bool:
        """Return whether ``column`` is required."""
        return self.columns is None or column in self.columns


EVERYTHING = Need()
NOTHING = Need((), Filter("Or"))


def create_placeholder(
    spark: SparkSession, table: str, schema: StructType
) -> DataFrame:
    """Create an empty DataFrame that :func:`get_scan_requirements` identifies as ``table``."""
    return spark.read.schema(schema).option(_SOURCE_TABLE_KEY, table).parquet()


def get_scan_requirements(query: DataFrame) -> dict[str, Need]:
    """Return each placeholder's combined scan requirements in ``query``, including subqueries."""
    spark = query.sparkSession
    plan = query._jdf.queryExecution().optimizedPlan()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    planner = spark._jsparkSession.sessionState().planner()
    columns = defaultdict(set)
    filters = defaultdict(list)
    for logical_plan in (plan, *as_java(plan.subqueriesAll())):
        for scan in as_java(planner.plan(logical_plan).next().collectLeaves()):
            is_file_scan = scan.getClass().getSimpleName() == "FileSourceScanExec"
            if (
                is_file_scan
                and (
                    table := scan.relation().options().get(_SOURCE_TABLE_KEY)
                ).isDefined()
            ):
                pushed_filters = tuple(
                    map(_convert_filter, as_java(scan.pushedDownFilters()))
                )
                columns[table.get()].update(scan.requiredSchema().fieldNames())
                filters[table.get()].append(Filter("And", parts=pushed_filters))
    return {
        name: Need(columns[name], Filter("Or", parts=tuple(filters[name])))
        for name in filters
    }


def _convert_filter(pushed) -> Filter:
    kind = pushed.productPrefix()
    fields = [pushed.productElement(index) for index in range(pushed.productArity())]
    if kind in ("And", "Or", "Not") or not fields:
        return Filter(kind, parts=tuple(map(_convert_filter, fields)))
    column, *values = fields
    if column.startswith("`"):
        column = column[1:-1].replace("``", "`")
    return Filter(kind, column, tuple(values[0] if kind == "In" else values))
