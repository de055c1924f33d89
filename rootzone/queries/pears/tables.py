"""Pear study tables in physical units, from daily means to the wide table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rootzone.columns import SERIES, TIME_INDEX
from rootzone.functions.soil import pressure_head
from rootzone.operators.cleaning import fill_nulls
from rootzone.operators.quality import report_violations
from rootzone.operators.retention import HAS_CURVE, to_water_content
from rootzone.plans import depth, pears
from rootzone.plans.pears import DATE, DEPTH, MOISTURE, TEMPERATURE, YEAR
from rootzone.sources.catalog import Catalog
from rootzone.workspace import materialize


def depth_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average moisture and temperature over the replicate sensors per plot, depth and day."""
    daily_means = pears.daily_means(Catalog.from_parquet(spark, data_dir))
    return daily_means.select(
        "orchard_id", "plot_id", DEPTH, YEAR, DATE, MOISTURE, TEMPERATURE, "n_readings"
    )


def depth_long_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plot, depth and day with its orchard, weather, treatments, irrigation and label."""
    long_df = pears.build_long_table(Catalog.from_parquet(spark, data_dir))
    return fill_nulls(long_df, depth.DEFAULT_FILLS)


def depth_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot valid series by depth to one row per plot and day, flagging and filling missing values.

    Logs how many series and plot-years were dropped, and fails if a filled column contains a null.
    """
    panel = depth.build_panel(
        Catalog.from_parquet(spark, data_dir), depth.DepthOptions()
    )
    return panel.rows.drop(SERIES, TIME_INDEX, "month")


def soil_water_content(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Convert daily means to pressure head and water content using each orchard's retention curve.

    Orchards that have readings but no usable curve are logged, or fail the job if ``strict``.
    """
    catalog = Catalog.from_parquet(spark, data_dir)
    potentials = pears.daily_means(catalog).select(
        "orchard_id",
        "plot_id",
        DEPTH,
        DATE,
        pressure_head(col(MOISTURE)).alias("head_cm"),
        col(MOISTURE).alias("vwc"),
    )
    curves_by_plot = catalog.table("plot").join(catalog.table("orchard"), "orchard_id")
    water_content = materialize(
        to_water_content(potentials, curves_by_plot, "plot_id", ["vwc"])
    )
    orchards_without_curve = (
        water_content.filter(~col(HAS_CURVE)).select("orchard_id").distinct()
    )
    report_violations(
        orchards_without_curve, "orchards without usable soil parameters", strict
    )
    return water_content
