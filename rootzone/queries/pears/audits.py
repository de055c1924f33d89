"""Audits of dropped records and hidden data quality issues in the pear pipelines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    try_divide,
)

from rootzone.functions.logic import first_match
from rootzone.functions.times import month_start
from rootzone.operators import quality
from rootzone.operators.cleaning import union_feeds
from rootzone.operators.ordering import number_rows
from rootzone.operators.quality import VERDICT
from rootzone.plans import depth, pears
from rootzone.plans.pears import DATE, MOISTURE
from rootzone.sources.catalog import Catalog
from rootzone.workspace import literal_table, materialize

_OPTIONS = depth.DepthOptions()


def depth_series_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of the four series quality rules fails first for each plot, depth and year."""
    daily_df = pears.build_deduplicated_long_table(
        Catalog.from_parquet(spark, data_dir)
    )
    return quality.series_verdicts(
        daily_df, _OPTIONS.series, DATE, MOISTURE, _OPTIONS.rules
    )


def depth_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count series and rows per verdict, before (``long``) and after (``wide``) the pivot."""
    daily_df = depth.build_days_with_verdicts(
        Catalog.from_parquet(spark, data_dir), _OPTIONS
    )
    daily_df = materialize(
        daily_df.select(
            *_OPTIONS.series, DATE, MOISTURE, pears.TEMPERATURE, "n_rows", VERDICT
        )
    )
    profiles = depth.build_profiles_with_verdicts(
        quality.filter_kept_rows(daily_df), _OPTIONS
    )
    long_counts = daily_df.groupBy(*_OPTIONS.series, VERDICT).agg(
        F.sum("n_rows").alias("n_rows")
    )
    wide_counts = profiles.groupBy(*_OPTIONS.panel_series, VERDICT).agg(
        count("*").alias("n_rows")
    )
    stage_verdicts = [
        *(("long", verdict) for verdict in quality.VERDICTS),
        *(("wide", verdict) for verdict in quality.BLACKOUT_VERDICTS),
    ]
    return (
        union_feeds(
            literal_table(spark, stage_verdicts, f"stage string, {VERDICT} string"),
            long_counts.withColumn("stage", lit("long")),
            wide_counts.withColumn("stage", lit("wide")),
        )
        .groupBy("stage", VERDICT)
        .agg(count("n_rows").alias("n_series"), F.sum("n_rows").alias("n_rows"))
        .fillna(0)
    )


def depth_step_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps and duplicate dates per series, counting gap days without evapotranspiration (ETo)."""
    catalog = Catalog.from_parquet(spark, data_dir)
    intervals = quality.find_irregular_intervals(
        pears.build_deduplicated_long_table(catalog), _OPTIONS.series, DATE
    )
    columns = intervals.columns
    # Both interval endpoints have ETo, so their rank difference counts the interval's ETo days.
    eto_records = catalog.table("station_daily").filter(col("kind") == "eto")
    eto_days = eto_records.select("kind", col(DATE).cast("date")).distinct()
    ranks = number_rows(eto_days, ["kind"], [DATE], "rank").drop("kind")
    for endpoint in ("from", "to"):
        intervals = intervals.join(
            ranks.toDF(f"{endpoint}_date", f"{endpoint}_rank"), f"{endpoint}_date"
        )
    days_without_eto = col("step_days") - (col("to_rank") - col("from_rank"))
    return intervals.select(
        *columns, days_without_eto.cast("int").alias("days_without_eto")
    )


def depth_orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings and log entries dropped by the star join, by first failed lookup."""
    catalog = Catalog.from_parquet(spark, data_dir)

    def select_with_flag(df: DataFrame, flag_column: str, *columns: str) -> DataFrame:
        return df.select(*columns, lit(True).alias(flag_column))

    orchards = select_with_flag(catalog.table("orchard"), "has_orchard", "orchard_id")
    plots = select_with_flag(catalog.table("plot"), "has_plot", "plot_id", "orchard_id")
    plots = plots.join(orchards, "orchard_id", "left")
    sensors = select_with_flag(
        catalog.table("field_sensor"), "has_sensor", "sensor_id", "plot_id"
    )
    eto_days = select_with_flag(
        pears.load_evapotranspiration(catalog), "has_eto", DATE
    ).distinct()

    def count_by_id(
        table: str, id_column: str, time_column: str, dimension_df: DataFrame
    ) -> DataFrame:
        """Count rows per ID before the dimension join to avoid skew from high-volume sensors."""
        return (
            catalog.table(table)
            .withColumn(DATE, col(time_column).cast("date"))
            .join(eto_days, DATE, "left")
            .groupBy(id_column, isnull(DATE).alias("undated"), "has_eto")
            .count()
            .join(dimension_df, id_column, "left")
            .withColumns({"source_table": lit(table), "id": col(id_column)})
        )

    orphan_rules = {
        "no_sensor": (col("source_table") == "soil_moisture") & isnull("has_sensor"),
        "no_plot": isnull("has_plot"),
        "no_orchard": isnull("has_orchard"),
        "no_date": col("undated"),
        "no_eto": isnull("has_eto"),
    }
    return (
        union_feeds(
            count_by_id(
                "soil_moisture",
                "sensor_id",
                DATE,
                sensors.join(plots, "plot_id", "left"),
            ),
            count_by_id("plot_log", "plot_id", "logged_at", plots),
        )
        .groupBy(
            "source_table",
            first_match(orphan_rules, otherwise="linked").alias("outcome"),
        )
        .agg(F.sum("count").alias("n_rows"), count_distinct("id").alias("n_ids"))
    )


def orchard_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize monthly rainfall per orchard, counting days whose records would fan out a join."""
    catalog = Catalog.from_parquet(spark, data_dir)
    gauge_days = (
        pears.load_rain_records(catalog)
        .groupBy("station_id", DATE)
        .agg(
            count("*").alias("n_records"),
            count("precip_daily").alias("n_amounts"),
            F.sum("precip_daily").alias("total"),
        )
    )
    mean_rainfall = try_divide(F.sum("total"), F.sum("n_amounts"))
    monthly_rainfall = (
        pears.join_gauge_allocations(gauge_days, catalog)
        .groupBy("station_ids", DATE)
        .agg(F.sum("n_records").alias("n_records"), mean_rainfall.alias("rain"))
        .groupBy("station_ids", month_start(col(DATE)).alias("month_start"))
        .agg(
            count("*").alias("n_days"),
            count_if(col("n_records") > 1).alias("n_doubled_days"),
            F.sum("rain").alias("precip_mm"),
            F.max("rain").alias("max_day_mm"),
        )
    )
    orchards = catalog.table("orchard").select("orchard_id", "station_ids")
    return orchards.join(monthly_rainfall, "station_ids").drop("station_ids")
