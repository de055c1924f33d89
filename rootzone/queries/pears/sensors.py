"""Soil sensor agreement across replicates and across depths."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, inline, isnotnull, lit, struct

from rootzone.operators.calibration import fit_offsets
from rootzone.operators.quality import SENSOR_LIMIT
from rootzone.operators.reshape import pivot_column_name, pivot_levels
from rootzone.operators.skew import join_group_totals
from rootzone.plans import pears
from rootzone.plans.pears import DATE, DEPTH, TEMPERATURE
from rootzone.sources.catalog import Catalog

_LOCATION_KEYS = ("plot_id", DEPTH)


def _compute_sensor_daily_means(catalog: Catalog, is_valid: Column) -> DataFrame:
    """Average the valid moisture readings per sensor and day, for sensors with a known location."""
    return (
        catalog.table("soil_moisture")
        .filter(is_valid & isnotnull(DATE))
        .groupBy("sensor_id", DATE)
        .agg(avg("soil_moisture").alias("moisture"))
        .join(catalog.table("field_sensor").dropna(), "sensor_id")
    )


def replicate_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each sensor's deviation from others at its plot and depth, which averaging hides."""
    daily_means = _compute_sensor_daily_means(
        Catalog.from_parquet(spark, data_dir), isnotnull("soil_moisture")
    )
    replicate_totals = (
        daily_means.groupBy(*_LOCATION_KEYS, DATE)
        .agg(F.sum("moisture").alias("total"), count("*").alias("n_sensors"))
        .filter(col("n_sensors") > 1)
    )
    mean_of_others = (col("total") - col("moisture")) / (col("n_sensors") - 1)
    deviation = col("moisture") - mean_of_others
    return (
        join_group_totals(daily_means, replicate_totals, [*_LOCATION_KEYS, DATE])
        .groupBy("sensor_id", *_LOCATION_KEYS)
        .agg(
            count("*").alias("n_days"), *_difference_aggregates(deviation, "deviation")
        )
    )


def sensor_offset_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's constant offset from the daily level of its plot and depth, in kPa.

    Offsets sum to zero over sensors that are linked by shared days. Saturated readings are ignored.
    """
    in_range = col("soil_moisture") > SENSOR_LIMIT
    daily_means = _compute_sensor_daily_means(
        Catalog.from_parquet(spark, data_dir), in_range
    )
    offsets = fit_offsets(daily_means, _LOCATION_KEYS, "sensor_id", DATE, "moisture")
    return offsets.select(
        "sensor_id", *_LOCATION_KEYS, "n_days", col("offset").alias("offset_kpa")
    )


def depth_temperature_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare deeper temperatures with the 30 cm value that the pipeline retains, per orchard."""
    reference_depth, *deeper_depths = depths = (30, 60, 90)
    index_columns = ["orchard_id", "plot_id", DATE]
    daily_means = pears.daily_means(Catalog.from_parquet(spark, data_dir))
    wide_df = pivot_levels(daily_means, index_columns, DEPTH, depths, [TEMPERATURE])
    temps = {depth: col(pivot_column_name(TEMPERATURE, depth)) for depth in depths}
    diffs = [
        struct(lit(d).alias(DEPTH), (temps[d] - temps[reference_depth]).alias("diff"))
        for d in deeper_depths
    ]
    return (
        wide_df.select("orchard_id", inline(array(*diffs)))
        .filter(isnotnull("diff"))
        .groupBy("orchard_id", DEPTH)
        .agg(count("*").alias("n_pairs"), *_difference_aggregates(col("diff"), "diff"))
    )


def _difference_aggregates(difference: Column, suffix: str) -> list[Column]:
    return [
        avg(difference).alias(f"mean_{suffix}"),
        avg(F.abs(difference)).alias(f"mean_abs_{suffix}"),
        F.max(F.abs(difference)).alias(f"max_abs_{suffix}"),
    ]
