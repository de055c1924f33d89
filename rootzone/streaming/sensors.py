"""Streaming tables built from the pear plots' daily sensor readings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    dayofyear,
    floor,
    isnotnull,
    lit,
    when,
    year,
)

from rootzone.operators.joins import inner_join_lookup
from rootzone.operators.quality import SeriesQualityRules
from rootzone.operators.reshape import pivot_column_name
from rootzone.operators.totals import RunningTotals
from rootzone.plans import pears
from rootzone.plans.depth import DepthOptions
from rootzone.plans.pears import DATE, DEPTH, MOISTURE, TEMPERATURE
from rootzone.sources.upserts import Partitioning
from rootzone.streaming.job import AVAILABLE_NOW, TriggerConfig, StreamJob
from rootzone.workspace import materialize

_WORD_BITS = 64
_WORDS_PER_YEAR = 6


def stream_depth_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each plot's daily moisture by depth, without quality filtering or imputation."""
    job = StreamJob(spark, data_dir, output_dir, "depth_profile", pace)
    options = DepthOptions()

    def pivot_by_depth(
        source_col: str, measure: str, depths: tuple[int, ...]
    ) -> dict[str, Column]:
        return {
            pivot_column_name(measure, d): when(col(DEPTH) == d, col(source_col))
            for d in depths
        }

    depth_columns = pivot_by_depth("soil_moisture", MOISTURE, options.depths)
    depth_columns |= pivot_by_depth(
        "soil_temp", TEMPERATURE, options.temperature_depths
    )
    sensors_df = job.catalog.table("field_sensor").filter(
        col(DEPTH).isin(*options.depths)
    )
    sensor_plots_df = materialize(pears.join_known_plots(sensors_df, job.catalog))

    def enrich_readings(readings_df: DataFrame) -> DataFrame:
        return inner_join_lookup(
            readings_df, sensor_plots_df, ["sensor_id"]
        ).withColumns(depth_columns)

    totals = RunningTotals(
        keys=("orchard_id", "plot_id", DATE),
        counts={"n_readings": count("*")},
        means=(*depth_columns,),
    )
    dated_df = job.read("soil_moisture").filter(isnotnull(DATE))
    return job.accumulate(dated_df, totals, dated_by=DATE, prepare=enrich_readings)


def stream_sensor_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally evaluate the series quality rules per sensor and year. Late rows can fill gaps."""
    job = StreamJob(spark, data_dir, output_dir, "sensor_health", pace)
    n_rows = count("*")
    n_days = _count_distinct_days_of_year(DATE)
    first_date, last_date = F.min(DATE), F.max(DATE)
    verdict = SeriesQualityRules().verdict(
        F.min("soil_moisture"), n_rows, n_days, first_date, last_date
    )
    health_df = (
        job.read("soil_moisture")
        .dropna(subset=["sensor_id", DATE])
        .groupBy("sensor_id", year(DATE).alias("year"))
        .agg(
            n_rows.alias("n_rows"),
            n_days.alias("n_days"),
            count("soil_moisture").alias("n_values"),
            first_date.alias("first_date"),
            last_date.alias("last_date"),
            verdict.alias("verdict"),
        )
    )
    return job.upsert(health_df, ["sensor_id", "year"], Partitioning("year", "hash"))


def _count_distinct_days_of_year(date_col: str) -> Column:
    """Count distinct days exactly, using a 48-byte bitmap that works in streaming aggregations."""
    day_of_year = dayofyear(date_col)
    word_index = floor(day_of_year / _WORD_BITS)
    bit_mask = call_function("shiftleft", lit(1).cast("long"), day_of_year % _WORD_BITS)
    bitmap_words = [
        bit_or(when(word_index == i, bit_mask).otherwise(0))
        for i in range(_WORDS_PER_YEAR)
    ]
    return sum(map(bit_count, bitmap_words)).cast("long")
