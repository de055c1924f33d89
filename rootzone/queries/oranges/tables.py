"""Orange study tables in original units, from individual readings to indexed panels."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, inline, lit, struct

from rootzone.columns import SERIES
from rootzone.operators.aggregation import AggregateFunction, Measure, aggregate
from rootzone.operators.cleaning import union_feeds
from rootzone.operators.grids import BinGrid, densify
from rootzone.plans import extras, fusion, oranges
from rootzone.plans.recipes import load_recipe
from rootzone.sources.catalog import Catalog
from rootzone.sources.deliveries import rejected_lines
from rootzone.sources.outputs import OutputFolder
from rootzone.sources.quarantine import accepted
from rootzone.sources.schemas import (
    DAILY_WEATHER_COLUMNS,
    HALFHOURLY_WEATHER_COLUMNS,
    PROBE_COLUMNS,
    PROBE_DEPTHS,
)
from rootzone.workspace import (
    literal_table,
    materialize,
    resolve_output_folder,
    run_concurrently,
    staging_scope,
)

FOUR_HOURS = timedelta(hours=4)

DESCRIPTIVE_STATISTICS = {
    "n_values": "count",
    "sum_value": "sum",
    "mean_value": "mean",
    "min_value": "min",
    "max_value": "max",
    "median_value": "median",
    "std_value": "std",
    "earliest_value": "first",
    "latest_value": "last",
}

_TREE_COLUMNS = ("date", "field_id", "plot_id", "treatment", *PROBE_COLUMNS)
_DAILY_COLUMNS = ("tree_id", *_TREE_COLUMNS, *DAILY_WEATHER_COLUMNS)


def probe_readings_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the database and CSV feeds under one schema, with each reading's half-hour slot."""
    return oranges.probe_readings(Catalog.from_parquet(spark, data_dir)).drop(
        "delivered_at"
    )


def tree_daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per tree and day, with the tree's plot and its field's daily weather."""
    catalog = Catalog.from_parquet(spark, data_dir)
    tree_days = fusion.build_daily_table(oranges.probe_readings(catalog), catalog)
    return tree_days.select(*_DAILY_COLUMNS)


def tree_daily_extra_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate undeclared probe feed columns to a mean or last text value per tree-day.

    Also writes the full daily table with the extra columns (``table``), their stored names and
    types (``columns``), and the quarantined input (``rejected_lines``).
    """
    catalog = Catalog.from_parquet(spark, data_dir)
    output = OutputFolder(
        spark, f"{resolve_output_folder(spark, output_dir)}/tree_days"
    )
    with staging_scope(), output.replacing() as writer:
        lines = materialize(oranges.probe_lines(catalog, undeclared=True))
        values, columns = extras.find_extras(catalog, lines, _DAILY_COLUMNS)
        readings = union_feeds(
            oranges.load_database_readings(catalog),
            oranges.to_file_readings(accepted(lines)),
        )
        tree_days = fusion.build_daily_table(readings, catalog).select(*_DAILY_COLUMNS)
        metadata_schema = "column_name string, stored_as string, is_numeric boolean"
        run_concurrently(
            spark,
            partial(
                writer.parquet,
                "table",
                extras.with_extra_columns(tree_days, values, columns),
            ),
            partial(writer.parquet, "values", fusion.with_plots(values, catalog)),
            partial(writer.parquet, "rejected_lines", rejected_lines(lines)),
            partial(
                writer.json,
                "columns",
                literal_table(spark, columns, metadata_schema).coalesce(1),
            ),
        )
    return output.read("values").select(
        "tree_id",
        "date",
        "column_name",
        "plot_id",
        "n_values",
        "mean_value",
        "last_text",
    )


def tree_binned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate probe readings and their half-hourly weather by tree and four-hour bin."""
    catalog = Catalog.from_parquet(spark, data_dir)
    options = load_recipe("fusion_subdaily_dataset").panel
    weather = oranges.halfhourly_weather(catalog.table("halfhourly_meteo"))
    bins = fusion.aggregate_tree_bins(
        oranges.probe_readings(catalog),
        weather,
        BinGrid(options.bin_width),
        options.measures,
    )
    return fusion.with_plots(bins, catalog).select(
        "tree_id", "datetime", *_TREE_COLUMNS, *HALFHOURLY_WEATHER_COLUMNS
    )


def fusion_daily_panel(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Build the indexed daily panel with irrigation and labels, trimmed to the labelled period."""
    return _build_panel_rows(spark, data_dir, "fusion_daily_dataset", strict=strict)


def fusion_subdaily_panel(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Join irrigation and noon labels to four-hour bins that have weather, then trim and index."""
    return _build_panel_rows(spark, data_dir, "fusion_subdaily_dataset", strict=strict)


def fusion_eight_hour_panel(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Build the sub-daily panel with eight-hour bins. Noon labels fall in the 08:00 bin."""
    width = timedelta(hours=8)
    return _build_panel_rows(
        spark, data_dir, "fusion_subdaily_dataset", bin_width=width, strict=strict
    )


def fusion_five_hour_panel(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Build the sub-daily panel with five-hour bins, whose start times vary by day and tree."""
    width = timedelta(hours=5)
    return _build_panel_rows(
        spark, data_dir, "fusion_subdaily_dataset", bin_width=width, strict=strict
    )


def _build_panel_rows(
    spark: SparkSession, data_dir: str, recipe_name: str, **overrides: object
) -> DataFrame:
    options = replace(load_recipe(recipe_name).panel, **overrides)
    panel = fusion.build_panel(Catalog.from_parquet(spark, data_dir), options)
    return panel.rows.withColumnRenamed(SERIES, "series_id")


def probe_dense_grid(
    spark: SparkSession, data_dir: str, width: timedelta = FOUR_HOURS
) -> DataFrame:
    """Return each tree's probe means on a dense time grid from its first to last non-empty bin."""
    readings = oranges.probe_readings(Catalog.from_parquet(spark, data_dir))
    binned = BinGrid.fit(readings, ["tree_id"], "slot", width).assign(
        readings, "slot", "bin_start"
    )
    bins = binned.groupBy("tree_id", "bin_start").agg(
        count("*").alias("n_readings"),
        *(avg(name).alias(name) for name in PROBE_COLUMNS),
    )
    return densify(bins, ["tree_id"], "bin_start", width, zeros=["n_readings"])


def resample_custom_scheme(
    spark: SparkSession,
    data_dir: str,
    width: timedelta = timedelta(hours=5),
    functions: Mapping[str, AggregateFunction] = DESCRIPTIVE_STATISTICS,
) -> DataFrame:
    """Aggregate readings by tree, non-empty bin and depth, with a column per ``functions`` entry."""
    measures = [
        Measure(column, function, f"{name}_{depth}")
        for depth, column in zip(PROBE_DEPTHS, PROBE_COLUMNS, strict=True)
        for name, function in functions.items()
    ]
    readings = oranges.probe_readings(Catalog.from_parquet(spark, data_dir))
    readings = materialize(
        readings.select("tree_id", "row_no", "read_at", "slot", *PROBE_COLUMNS)
    )
    binned = BinGrid.fit(readings, ["tree_id"], "slot", width).assign(
        readings, "slot", "bin_start"
    )
    depth_structs = [
        struct(
            lit(depth).alias("depth_cm"),
            *(col(f"{name}_{depth}").alias(name) for name in functions),
        )
        for depth in PROBE_DEPTHS
    ]
    keys = ["tree_id", "bin_start"]
    return aggregate(binned, keys, measures, "read_at").select(
        *keys, inline(array(*depth_structs))
    )


def weather_binned_totals(
    spark: SparkSession, data_dir: str, width: timedelta = FOUR_HOURS
) -> DataFrame:
    """Aggregate weather by field and bin, with rainfall totals independent of probe readings."""
    weather = oranges.load_latest_weather_revisions(
        Catalog.from_parquet(spark, data_dir)
    )
    grid = BinGrid.fit(weather, ["field_id"], "datetime", width)
    measures = [
        Measure(name, "sum" if name == "precipitation" else "mean")
        for name in HALFHOURLY_WEATHER_COLUMNS
    ]
    return aggregate(
        grid.assign(weather, "datetime", "bin_start"),
        ["field_id", "bin_start"],
        [Measure("id", "count", "n_rows"), *measures],
    )
