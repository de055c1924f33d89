"""Handle probe feed columns outside the declared schema, such as remarks or battery voltage.

Column names come from the file headers and the database table. Values are held as strings in one
map per reading, and aggregated by day before their types are needed. The feeds are therefore read
once, regardless of how many extra columns exist or how sparse they are. Binned and individual
readings need the types up front, which takes one inference pass that shuffles only names.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    create_map,
    explode,
    isnull,
    lit,
    struct,
    try_element_at,
    when,
)

from rootzone.errors import RecipeError, SourceError
from rootzone.functions.text import parse_number
from rootzone.operators.aggregation import NUMERIC_FUNCTIONS, Measure
from rootzone.operators.cleaning import union_feeds
from rootzone.plans import oranges
from rootzone.sources.catalog import Catalog
from rootzone.sources.deliveries import EXTRAS, PROBE_FILES, find_extra_headers
from rootzone.sources.quarantine import accepted
from rootzone.sources.schemas import cast_to_schema, undeclared_columns, without_nan
from rootzone.workspace import materialize

# String values that are treated as null.
NULL_MARKERS = ("", "NA", "NaN")
# Exceeding this limit indicates files with no header row, and would produce an unusable table.
MOST_EXTRA_COLUMNS = 1000

_FEED_TABLE = "vol_water_content"
_TREE_DAY_KEYS = ["tree_id", "date"]


class ExtraColumn(NamedTuple):
    """An extra column's source name, output name and inferred type."""

    column_name: str
    stored_as: str
    is_numeric: bool


def resolve_extra_column_names(
    catalog: Catalog, reserved_names: Iterable[str]
) -> dict[str, str]:
    """Map the extra columns of both feeds to output names using :func:`make_unique_names`."""
    file_headers = find_extra_headers(
        oranges.load_deliveries(catalog), PROBE_FILES
    ).head(MOST_EXTRA_COLUMNS + 1)
    table_columns = undeclared_columns(catalog.all_columns(_FEED_TABLE), _FEED_TABLE)
    source_names = {name for (name,) in file_headers}.union(table_columns)
    if len(source_names) > MOST_EXTRA_COLUMNS:
        raise SourceError(
            f"The probe feeds have over {MOST_EXTRA_COLUMNS} extra columns"
        )
    return make_unique_names(source_names, reserved_names)


def make_unique_names(
    source_names: Iterable[str], reserved_names: Iterable[str]
) -> dict[str, str]:
    """Map ``source_names``, in ascending order, to unique names not in ``reserved_names``.

    Replace dots, backticks and asterisks with ``_``, then append underscores until there is no
    case-insensitive collision.
    """
    name_mapping = {}
    used_names = {name.lower() for name in reserved_names}
    for name in sorted(source_names):
        name_mapping[name] = re.sub(r"[.`*]", "_", name)
        while name_mapping[name].lower() in used_names:
            name_mapping[name] += "_"
        used_names.add(name_mapping[name].lower())
    return name_mapping


def aggregate_daily_extras(
    catalog: Catalog, lines: DataFrame
) -> tuple[DataFrame, set[str]]:
    """Return each extra column's aggregates by tree and day, and the names of the text columns.

    ``lines`` are the validated probe lines with their extra cells. A column is numeric if all its
    values in both feeds are numbers. Numeric columns get a daily ``mean_value``. Text columns get
    ``last_text``, the day's latest non-null value, with ties broken by the greatest value.
    """
    daily_df = materialize(
        _values(lines, _read_database_extras(catalog))
        .withColumn("date", col("read_at").cast("date"))
        .groupBy(*_TREE_DAY_KEYS, "column_name")
        .agg(
            count("*").alias("n_values"),
            count("number").alias("n_numbers"),
            avg("number").alias("mean_value"),
            F.max(struct("read_at", "text"))["text"].alias("last_text"),
        )
    )
    text_columns_df = (
        daily_df.filter("n_numbers < n_values").select("column_name").distinct()
    )
    text_columns = {name for (name,) in text_columns_df.collect()}
    is_text = col("column_name").isin(*text_columns)
    typed_columns = {
        "mean_value": when(~is_text, col("mean_value")),
        "last_text": when(is_text, col("last_text")),
    }
    return daily_df.withColumns(typed_columns).drop("n_numbers"), text_columns


def find_extras(
    catalog: Catalog, lines: DataFrame, reserved_names: Iterable[str]
) -> tuple[DataFrame, list[ExtraColumn]]:
    """Return the aggregates from :func:`aggregate_daily_extras` and each extra column's metadata.

    Columns with no values are treated as numeric.
    """
    name_mapping = resolve_extra_column_names(catalog, reserved_names)
    extras_df, text_columns = aggregate_daily_extras(catalog, lines)
    return extras_df, [
        ExtraColumn(name, name_mapping[name], name not in text_columns)
        for name in name_mapping
    ]


def with_extra_columns(
    days: DataFrame, extras_df: DataFrame, columns: Sequence[ExtraColumn]
) -> DataFrame:
    """Add a typed, nullable column to ``days`` for each of ``columns``, joining on tree and day."""

    def build_pivot_column(column: ExtraColumn) -> Column:
        value = col("mean_value" if column.is_numeric else "last_text")
        matched_value = when(col("column_name") == column.column_name, value)
        return F.max(matched_value).alias(column.stored_as)

    if not columns:
        return days
    return days.join(
        extras_df.groupBy(_TREE_DAY_KEYS).agg(*map(build_pivot_column, columns)),
        _TREE_DAY_KEYS,
        "left",
    )


def load_readings_with_extras(
    catalog: Catalog,
    lines: DataFrame,
    treatments: oranges.TreeTreatments,
    name_mapping: Mapping[str, str],
    measures: Sequence[Measure] = (),
) -> DataFrame:
    """Union both feeds and add the extra columns in ``name_mapping`` (source to output name).

    Types are inferred as in :func:`aggregate_daily_extras`, and missing values are null. Raises
    ``RecipeError`` with a sample value if any of ``measures`` applies a numeric function to text.
    """
    database_extras_df = _read_database_extras(catalog)
    is_requested_text = col("column_name").isin(*name_mapping) & isnull("number")
    samples_df = (
        _values(lines, database_extras_df)
        .filter(is_requested_text)
        .groupBy("column_name")
        .agg(F.min("text"))
    )
    text_samples = {name_mapping[name]: sample for name, sample in samples_df.collect()}
    for measure in measures:
        if measure.column in text_samples and measure.function in NUMERIC_FUNCTIONS:
            raise RecipeError(
                f"{measure.name} has no {measure.function}, "
                f"as it holds text such as {text_samples[measure.column]!r}"
            )
    database_readings_df = (
        oranges.load_database_readings(catalog, treatments)
        if database_extras_df is None
        else oranges.to_database_readings(database_extras_df, treatments, EXTRAS)
    )
    readings_df = union_feeds(
        database_readings_df, oranges.to_file_readings(accepted(lines), EXTRAS)
    )
    typed_columns = {
        alias: cast_extra_cell(name, alias in text_samples)
        for name, alias in name_mapping.items()
    }
    return readings_df.withColumns(typed_columns).drop(EXTRAS)


def cast_extra_cell(name: str, is_text: bool) -> Column:
    """Extract the extra cell with source name ``name`` as text or a number; null if missing."""
    raw_value = try_element_at(EXTRAS, lit(name))
    return (
        when(~raw_value.isin(*NULL_MARKERS), raw_value)
        if is_text
        else parse_number(raw_value)
    )


def explode_extra_cells(rows: DataFrame, *keys: str) -> DataFrame:
    """Explode non-missing extra cells into rows with ``text`` and, if numeric, ``number``."""
    return (
        rows.select(*keys, explode(EXTRAS).alias("column_name", "text"))
        .filter(~col("text").isin(*NULL_MARKERS))
        .withColumn("number", parse_number(col("text")))
    )


def _read_database_extras(catalog: Catalog) -> DataFrame | None:
    """Return valid database readings with their extra cells, or None if no extra columns exist."""
    source_df = catalog.all_columns(_FEED_TABLE)
    map_args = [
        expr
        for name in undeclared_columns(source_df, _FEED_TABLE)
        for expr in (lit(name), col("`" + name.replace("`", "``") + "`").cast("string"))
    ]
    if not map_args:
        return None
    typed_df = cast_to_schema(
        source_df, _FEED_TABLE, further=[create_map(*map_args).alias(EXTRAS)]
    )
    return oranges.filter_valid_probe_rows(without_nan(typed_df))


def _values(lines: DataFrame, database_extras_df: DataFrame | None) -> DataFrame:
    readings_df = (
        accepted(lines)
        if database_extras_df is None
        else union_feeds(accepted(lines), database_extras_df)
    )
    return explode_extra_cells(readings_df, "tree_id", "read_at")
