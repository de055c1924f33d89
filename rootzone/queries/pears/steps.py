"""Intermediate pear pipeline steps, for tracing where a row was dropped, duplicated or changed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rootzone.operators import quality
from rootzone.operators.cleaning import fill_nulls
from rootzone.operators.joins import deduplicate_with_counts, inner_join_lookup
from rootzone.operators.skew import split_by_groups
from rootzone.plans import depth, pears
from rootzone.plans.pears import DATE, DEPTH, MOISTURE, TREATMENT_COLUMNS, YEAR
from rootzone.sources.catalog import Catalog
from rootzone.workspace import materialize

_OPTIONS = depth.DepthOptions()
_DAILY_COLUMNS = ("plot_id", DEPTH, DATE, MOISTURE)


def resolved_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sensor reading to its depth, plot and orchard, dropping unmatched readings."""
    catalog = Catalog.from_parquet(spark, data_dir)
    location_columns = ("orchard_id", "orchard_name", "plot_id", DEPTH)
    sensors = pears.join_sites(catalog.table("field_sensor"), catalog).select(
        "sensor_id", *location_columns
    )
    readings = catalog.table("soil_moisture")
    joined_df = inner_join_lookup(readings, materialize(sensors), ["sensor_id"])
    return joined_df.select(*location_columns, *readings.columns)


def days_with_evapotranspiration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily means to regional evapotranspiration.

    Days with no match are dropped, and days with multiple matches are duplicated.
    """
    catalog = Catalog.from_parquet(spark, data_dir)
    return pears.with_evapotranspiration(pears.daily_means(catalog), catalog).select(
        *_DAILY_COLUMNS, "eto"
    )


def days_with_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join daily means to the rainfall at each of their orchard's gauges."""
    catalog = Catalog.from_parquet(spark, data_dir)
    plots = catalog.table("plot").join(catalog.table("orchard"), "orchard_id", "left")
    daily_df = pears.average_replicate_sensors(catalog).join(plots, "plot_id")
    return pears.with_rain(daily_df, catalog).select(*_DAILY_COLUMNS, "precip_daily")


def days_with_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily means with their plot's treatments for that year, before defaults are applied."""
    catalog = Catalog.from_parquet(spark, data_dir)
    daily_df = pears.average_replicate_sensors(catalog).join(
        catalog.table("plot"), "plot_id"
    )
    return pears.with_treatments(daily_df).select(
        *_DAILY_COLUMNS, YEAR, *TREATMENT_COLUMNS
    )


def days_with_irrigation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join daily means to irrigation events by plot and day, defaulting the amount to 0."""
    catalog = Catalog.from_parquet(spark, data_dir)
    daily_df = pears.with_irrigation(pears.daily_means(catalog), catalog)
    return fill_nulls(daily_df, {"irrigation_amount": 0.0}).select(
        *_DAILY_COLUMNS, "irrigation_amount"
    )


def _split_at_rule(
    rule: str, spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Split the long table into (passed, rejected) by series rules up to and including ``rule``."""
    catalog = Catalog.from_parquet(spark, data_dir)
    series_keys = _OPTIONS.series
    long_df = materialize(fill_nulls(pears.build_long_table(catalog), _OPTIONS.fills))
    daily_df = deduplicate_with_counts(
        long_df.select(*series_keys, DATE, MOISTURE), [*series_keys, DATE]
    )
    verdicts = quality.series_verdicts(
        daily_df, series_keys, DATE, MOISTURE, _OPTIONS.rules
    )
    applied_rules = quality.VERDICTS[: quality.VERDICTS.index(rule) + 1]
    return split_by_groups(
        long_df, verdicts.filter(col(quality.VERDICT).isin(*applied_rules)), series_keys
    )


def rows_after_saturation_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the long table without series whose daily mean ever reached the sensor limit."""
    return _split_at_rule("saturated", spark, data_dir)[0]


def rows_after_empty_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the long table without series that are saturated or have no moisture values."""
    return _split_at_rule("empty", spark, data_dir)[0]


def rows_after_length_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the long table without saturated, empty or short series. Series with gaps remain."""
    return _split_at_rule("short", spark, data_dir)[0]


def kept_long_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the long table after applying all four series quality rules."""
    return quality.filter_kept_rows(
        depth.build_days_with_verdicts(Catalog.from_parquet(spark, data_dir), _OPTIONS)
    )


def rejected_long_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows of the series that fail a quality rule, for inspection."""
    return _split_at_rule("gapped", spark, data_dir)[1]


def pivoted_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the valid series to one column per depth, leaving missing values null."""
    return depth.pivot_by_depth(kept_long_rows(spark, data_dir), _OPTIONS)


def filled_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag and fill missing values in the pivoted rows, and mark plot-years with a blackout."""
    profiles = depth.build_profiles_with_verdicts(
        kept_long_rows(spark, data_dir), _OPTIONS
    )
    panel_columns = _OPTIONS.columns(Catalog.from_parquet(spark, data_dir))
    return profiles.select(
        *(name for name in panel_columns if name in profiles.columns),
        (col(quality.VERDICT) == quality.BLACKOUT).alias("blacked_out"),
    )
