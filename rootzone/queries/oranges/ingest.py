"""Ingestion jobs for delivered files, database tables and late-arriving readings."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import timedelta
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    count,
    count_if,
    isnull,
    min_by,
    nullif,
    struct,
    when,
)

from rootzone.functions.logic import any_of
from rootzone.operators.cleaning import union_feeds
from rootzone.operators.skew import join_group_totals
from rootzone.plans import incremental, oranges
from rootzone.sources.catalog import Catalog
from rootzone.sources.csv_files import read_deliveries
from rootzone.sources.deliveries import (
    IRRIGATION_FILES,
    PROBE_FILES,
    CsvColumn,
    describe_files,
    parse_and_validate_lines,
)
from rootzone.sources.quarantine import REASON_COLUMN, write_with_quarantine
from rootzone.sources.sql import SqlQuery
from rootzone.workspace import materialize, resolve_output_folder, staging_scope


def probe_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all probe files into one typed table, quarantining rejected lines with a reason."""
    lines = oranges.probe_lines(Catalog.from_parquet(spark, data_dir))
    folder = f"{resolve_output_folder(spark, output_dir)}/probe_lines"
    return write_with_quarantine(lines, folder).drop("delivered_at", "line")


def remarked_probe_ingest(
    spark: SparkSession,
    paths: Sequence[str],
    output_dir: str | None = None,
    quoted_line_breaks: bool = True,
) -> DataFrame:
    """Ingest probe files from disk into one typed table, supporting multiline remarks.

    Rejected records are quarantined with their file, starting line and rejection reason.
    """
    columns = (*PROBE_FILES.columns, CsvColumn("remark"))
    layout = replace(
        PROBE_FILES, columns=columns, quoted_line_breaks=quoted_line_breaks
    )
    with staging_scope():
        records = parse_and_validate_lines(
            read_deliveries(spark, layout, paths), layout
        )
        folder = f"{resolve_output_folder(spark, output_dir)}/probe_records"
        return write_with_quarantine(records, folder).drop("delivered_at", "line")


def irrigation_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all irrigation files into one typed table, quarantining rejected lines."""
    lines = oranges.irrigation_lines(Catalog.from_parquet(spark, data_dir))
    folder = f"{resolve_output_folder(spark, output_dir)}/irrigation_lines"
    return write_with_quarantine(lines, folder).drop("delivered_at", "line")


def csv_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's accepted/rejected line counts, missing columns and any file it duplicates."""
    layouts = (PROBE_FILES, IRRIGATION_FILES)
    deliveries = oranges.load_deliveries(Catalog.from_parquet(spark, data_dir))
    line_counts = (
        union_feeds(
            *(parse_and_validate_lines(deliveries, layout) for layout in layouts)
        )
        .groupBy("file_name")
        .agg(
            count_if(isnull(REASON_COLUMN)).alias("n_accepted"),
            count(REASON_COLUMN).alias("n_rejected"),
        )
    )
    missing_columns = coalesce(
        *(when(layout.covers(), layout.missing_columns()) for layout in layouts)
    )
    files = describe_files(
        deliveries.filter(any_of(layout.covers() for layout in layouts))
    )
    files = materialize(
        files.withColumn("missing_columns", array_join(missing_columns, ","))
    )
    originals = files.groupBy("digest").agg(
        min_by("file_name", struct("delivered_at", "file_name")).alias("original")
    )
    return (
        join_group_totals(files, originals, ["digest"])
        .join(line_counts, "file_name", "left")
        .fillna(0)
        .select(
            *line_counts.columns,
            "missing_columns",
            nullif("original", "file_name").alias("copy_of"),
        )
    )


def halfhourly_weather_clean(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    corrections: Mapping[int, timedelta] = oranges.WEATHER_CORRECTIONS,
) -> DataFrame:
    """Parse and correct half-hourly weather timestamps, quarantining unparseable rows."""
    raw = Catalog.from_parquet(spark, data_dir).table("halfhourly_meteo")
    folder = f"{resolve_output_folder(spark, output_dir)}/halfhourly_weather"
    return write_with_quarantine(
        oranges.validate_weather_rows(raw, corrections), folder
    ).drop("raw_time")


def sql_file_query(
    spark: SparkSession, data_dir: str, query: SqlQuery | None = None
) -> DataFrame:
    """Run a user-supplied SQL query on the source tables, defaulting to the bundled probe query."""
    catalog = Catalog.from_parquet(spark, data_dir)
    with resources.as_file(
        resources.files("rootzone") / "recipes/good_probe_rows.sql"
    ) as default_path:
        return (query or SqlQuery(file=f"file://{default_path}", keep_nan=True)).run(
            catalog
        )


def probe_feeds_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the database feed, then the CSV feed, keeping one reading per tree and timestamp."""
    catalog = Catalog.from_parquet(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    table = incremental.ReadingTable(spark, f"{folder}/probe_readings")
    table.merge(oranges.load_database_readings(catalog))
    lines = write_with_quarantine(oranges.probe_lines(catalog), f"{folder}/probe_lines")
    table.merge(oranges.to_file_readings(lines))
    return table.read().drop("delivered_at")


def daily_means_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, loads: int = 3
) -> DataFrame:
    """Incrementally refresh the stored daily probe means, loading new IDs in batches."""
    raw = Catalog.from_parquet(spark, data_dir).table("vol_water_content")
    means = incremental.DailyMeans(
        raw, f"{resolve_output_folder(spark, output_dir)}/daily_means"
    )
    for last_id in means.pending_loads(loads):
        means.load_through(last_id)
    return means.read()
