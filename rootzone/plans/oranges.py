"""Load and clean the orange study's individual feeds: probes, weather, irrigation and labels.

Functions that take a DataFrame are row-level transforms, so they support both batch and streaming.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, isnull, lit, when

from rootzone.functions.logic import (
    any_of,
    with_pushdown_barrier,
    first_match,
    map_to_constant,
)
from rootzone.functions.text import id_suffix
from rootzone.functions.times import (
    SECOND,
    floor_time,
    nearest_slot,
    parse_day,
    parse_time,
)
from rootzone.operators.cleaning import (
    drop_sentinel_rows,
    is_numeric,
    keep_latest,
    apply_time_corrections,
    union_feeds,
)
from rootzone.options import Options
from rootzone.sources.catalog import Catalog
from rootzone.sources.deliveries import (
    IRRIGATION_FILES,
    PROBE_FILES,
    parse_and_validate_lines,
)
from rootzone.sources.quarantine import REASON_COLUMN, accepted
from rootzone.sources.schemas import (
    PROBE_COLUMNS,
    passthrough_columns,
    measure_columns,
    value_columns,
)

LABEL = "avg_swp"
IRRIGATION_KEYS = ("date", "plot_id", "field_id", "treatment")
READING_KEYS = (
    "feed",
    "file_name",
    "row_no",
    "tree_id",
    "field_id",
    "treatment",
    "read_at",
    "date",
    "slot",
)

# The value that data loggers write for an invalid reading.
SENTINEL = -1
# Labels below this threshold (in MPa) are measurement errors.
LABEL_FLOOR = -2.0
# Known timestamp errors in the half-hourly weather: row id -> offset to apply.
WEATHER_CORRECTIONS = {112546: timedelta(days=-1)}


@dataclass(frozen=True)
class TreeTreatments(Options):
    """Tree-to-treatment mapping for the database feed, which has no treatment column.

    One tree is fully irrigated (1); all others get reduced irrigation (3).
    """

    by_tree: Mapping[str, str] = field(default_factory=lambda: {"3_2_0": "1"})
    default: str = "3"


STUDY_TREATMENTS = TreeTreatments()


def probe_rejection_rules() -> dict[str, Column]:
    """Return rejection rules for database readings, in order of precedence. Requires ``read_at``."""
    values = [col(name) for name in PROBE_COLUMNS]
    return {
        "sentinel": any_of(value == SENTINEL for value in values),
        "null": any_of(value.isNull() for value in values),
        "bad_time": isnull("read_at"),
    }


def with_read_time(raw: DataFrame) -> DataFrame:
    """Add the parsed ``datetime`` of a database reading as ``read_at``."""
    return raw.withColumn("read_at", with_pushdown_barrier(parse_time(col("datetime"))))


def validate_probe_rows(raw: DataFrame) -> DataFrame:
    """Add ``read_at`` and a rejection reason (null if valid) to each database reading."""
    rules = {**probe_rejection_rules(), "no_tree": isnull("tree_id")}
    return with_read_time(raw).withColumn(REASON_COLUMN, first_match(rules))


def filter_valid_probe_rows(raw: DataFrame) -> DataFrame:
    """Keep database readings with a tree id, a parseable timestamp and four valid probe values."""
    complete = drop_sentinel_rows(
        raw.filter(isnotnull("tree_id")), PROBE_COLUMNS, SENTINEL
    )
    return with_read_time(complete).filter(isnotnull("read_at"))


def with_treatment(
    readings: DataFrame, treatments: TreeTreatments = STUDY_TREATMENTS
) -> DataFrame:
    """Add ``treatment`` to database readings, looked up by ``tree_id``."""
    return readings.withColumn(
        "treatment",
        map_to_constant(col("tree_id"), treatments.by_tree, treatments.default),
    )


def align(readings: DataFrame) -> DataFrame:
    """Add ``field_id``, ``date`` and the nearest half-hour ``slot``.

    The date is derived before rounding, so a 23:50 reading keeps its date but gets the next day's slot.
    """
    read_at = col("read_at")
    return readings.withColumns(
        {
            "field_id": id_suffix(col("tree_id")),
            "date": read_at.cast("date"),
            "slot": nearest_slot(read_at),
        }
    )


def load_deliveries(catalog: Catalog) -> DataFrame:
    """Load all delivered CSV files."""
    return catalog.table(catalog.delivery_table)


def probe_lines(
    catalog: Catalog, extra_columns: Sequence[str] = (), undeclared: bool = False
) -> DataFrame:
    """Parse and validate all probe file lines, optionally keeping ``undeclared`` columns."""
    layout = replace(PROBE_FILES.with_measures(extra_columns), keeps_extras=undeclared)
    return parse_and_validate_lines(load_deliveries(catalog), layout)


def irrigation_lines(catalog: Catalog) -> DataFrame:
    """Parse and validate all irrigation file lines."""
    return parse_and_validate_lines(load_deliveries(catalog), IRRIGATION_FILES)


def irrigation(lines: DataFrame) -> DataFrame:
    """Select the join keys, amounts and passthrough columns from accepted irrigation lines."""
    return accepted(lines).select(
        *IRRIGATION_KEYS, "irr_mm", *passthrough_columns(lines)
    )


def load_database_readings(
    catalog: Catalog,
    treatments: TreeTreatments = STUDY_TREATMENTS,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Load valid database readings. For SQLite, the filter is pushed down to the database."""
    valid_rows = catalog.query(
        lambda source: filter_valid_probe_rows(
            source.table("vol_water_content", extra_columns)
        )
    )
    return to_database_readings(valid_rows, treatments)


def to_database_readings(
    valid_rows: DataFrame, treatments: TreeTreatments, *extra_columns: str
) -> DataFrame:
    """Convert valid database rows to the common readings schema, plus any ``extra_columns``."""
    provenance = {"feed": lit("db"), "file_name": lit(""), "row_no": col("id")}
    delivered_at = lit(None).cast("timestamp_ntz").alias("delivered_at")
    readings = align(with_treatment(valid_rows, treatments)).withColumns(provenance)
    return readings.select(
        *READING_KEYS, *measure_columns(readings), delivered_at, *extra_columns
    )


def to_file_readings(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert accepted file lines to the common readings schema, preserving nulls and -1 values."""
    provenance = {"feed": lit("csv"), "row_no": col("line_no")}
    readings = align(lines).withColumns(provenance)
    return readings.select(
        *READING_KEYS, *measure_columns(readings), "delivered_at", *extra_columns
    )


def probe_readings(catalog: Catalog) -> DataFrame:
    """Union the database and file probe feeds without deduplicating."""
    return union_feeds(
        load_database_readings(catalog),
        to_file_readings(accepted(probe_lines(catalog))),
    )


def validate_weather_rows(
    raw: DataFrame, corrections: Mapping[int, timedelta] = WEATHER_CORRECTIONS
) -> DataFrame:
    """Parse half-hourly weather timestamps, truncate them to seconds and apply corrections.

    Rows with an unparseable timestamp get a rejection reason and keep the original in ``raw_time``.
    """
    is_unparseable = isnull("read_at")
    parsed = with_read_time(raw).select(
        "id",
        "field_id",
        floor_time(col("read_at"), SECOND).alias("datetime"),
        *value_columns(raw),
        when(is_unparseable, "bad_time").alias(REASON_COLUMN),
        when(is_unparseable, col("datetime")).alias("raw_time"),
    )
    return apply_time_corrections(parsed, "id", "datetime", corrections)


def halfhourly_weather(
    raw: DataFrame, corrections: Mapping[int, timedelta] = WEATHER_CORRECTIONS
) -> DataFrame:
    """Return half-hourly weather rows with a valid timestamp, without deduplicating."""
    return accepted(validate_weather_rows(raw, corrections)).drop("raw_time")


def load_latest_weather_revisions(catalog: Catalog) -> DataFrame:
    """Load the latest weather revision for each field and timestamp."""
    weather = halfhourly_weather(
        catalog.table("halfhourly_meteo").filter(isnotnull("field_id"))
    )
    return keep_latest(weather, ["field_id", "datetime"], col("id"))


def load_daily_weather(
    catalog: Catalog, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Load one weather row per field and day, averaging duplicates. ``n_daily`` counts source rows."""
    raw = catalog.table("daily_meteo", extra_columns)
    return (
        raw.withColumn("date", with_pushdown_barrier(parse_day(col("date"))))
        .dropna(subset=["field_id", "date"])
        .groupBy("field_id", "date")
        .agg(
            count("*").alias("n_daily"), *_duplicate_aggregates(raw, value_columns(raw))
        )
    )


def parse_labels(raw: DataFrame) -> DataFrame:
    """Parse the ``date`` of manually measured labels. Unparseable dates become null."""
    return raw.withColumn("date", with_pushdown_barrier(parse_day(col("date"))))


def labels(catalog: Catalog) -> DataFrame:
    """Load and deduplicate labels, keeping different values for the same tree and day.

    Rows that differ only in passthrough columns are merged into one label.
    """
    df = parse_labels(catalog.table("tree_swp"))
    if passthrough := passthrough_columns(df):
        return df.groupBy(df.drop(*passthrough).columns).agg(
            *_duplicate_aggregates(df, passthrough)
        )
    return df.distinct()


def _duplicate_aggregates(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Build aggregates to merge unordered duplicates: mean for numeric columns, max for the rest."""
    return [
        (avg if is_numeric(df, name) else F.max)(name).alias(name) for name in columns
    ]
