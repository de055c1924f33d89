"""Water supply and water stress in the pear plots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    explode,
    isnotnull,
    when,
    zeroifnull,
)

from rootzone.functions.times import time_literal
from rootzone.operators.aggregation import Measure, aggregate
from rootzone.operators.balance import bounded_running_balance
from rootzone.operators.regression import fit_grouped_regressions
from rootzone.operators.runs import find_consecutive_date_runs
from rootzone.plans import depth, pears
from rootzone.plans.pears import (
    DATE,
    DEPTH,
    MOISTURE,
    PLOT_DAY_KEYS,
    TREATMENT_COLUMNS,
    YEAR,
)
from rootzone.plans.recipes import load_recipe
from rootzone.sources.catalog import Catalog
from rootzone.workspace import materialize


def _build_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide table and add ``moist``: the moisture at 30 cm, or null where imputed."""
    wide_df = depth.build_wide_table(
        Catalog.from_parquet(spark, data_dir), depth.DepthOptions()
    )
    measured_moisture = when(col("avg_moist_30_missing") == 0, col("avg_moist_30"))
    return wide_df.withColumn("moist", measured_moisture)


def treatment_stress_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize measured stress and water supply by year and by irrigation and pruning treatment."""
    keys = [YEAR, *TREATMENT_COLUMNS]
    supply_columns = {
        "mean_irrigation": "irrigation_amount",
        "mean_precip": "precip_daily",
        "mean_eto": "eto",
        "mean_moist_30": "moist",
    }
    daily_df = _build_wide_table(spark, data_dir).select(
        *keys, "plot_id", "swp_mpa", *supply_columns.values()
    )
    daily_df = materialize(daily_df)
    labels = daily_df.select(*keys, "swp_mpa").dropna()
    medians = aggregate(labels, keys, [Measure("swp_mpa", "median", "median_swp")])
    summary_df = daily_df.groupBy(*keys).agg(
        count_distinct("plot_id").alias("n_plots"),
        count("*").alias("n_days"),
        count("swp_mpa").alias("n_labels"),
        avg("swp_mpa").alias("mean_swp"),
        F.min("swp_mpa").alias("min_swp"),
        *(avg(column).alias(name) for name, column in supply_columns.items()),
    )
    return summary_df.join(medians, keys, "left").select(
        *keys,
        "n_plots",
        "n_days",
        "n_labels",
        "mean_swp",
        "median_swp",
        "min_swp",
        *supply_columns,
    )


def irrigation_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the soil water potential on the days before and after each irrigation, per depth."""
    catalog = Catalog.from_parquet(spark, data_dir)
    events = (
        pears.load_plot_log_entries(catalog, "irrigation", "amount")
        .filter(col("amount") > 0)
        .groupBy("plot_id", col(DATE).alias("date"))
        .agg(F.sum("amount").alias("irrigation_mm"))
    )
    adjacent_dates = explode(array(date_sub("date", 1), date_add("date", 1)))
    is_before = col(DATE) < col("date")
    return (
        pears.join_known_plots(events, catalog)
        .withColumn(DATE, adjacent_dates)
        .join(
            pears.average_replicate_sensors(catalog).filter(isnotnull(DEPTH)),
            list(PLOT_DAY_KEYS),
        )
        .groupBy("plot_id", "date", DEPTH)
        .agg(
            F.max("irrigation_mm").alias("irrigation_mm"),
            F.max(when(is_before, col(MOISTURE))).alias("moist_before"),
            F.max(when(~is_before, col(MOISTURE))).alias("moist_after"),
        )
        .dropna(subset=["moist_before", "moist_after"])
        .withColumn("change_kpa", col("moist_after") - col("moist_before"))
    )


def dry_spells(
    spark: SparkSession, data_dir: str, threshold_kpa: float = -80.0
) -> DataFrame:
    """Find runs of consecutive days at or below the threshold, with their peak measured stress."""
    catalog = Catalog.from_parquet(spark, data_dir)
    # Round so that floating-point summation order cannot push a mean across the threshold.
    is_dry = F.round(MOISTURE, 6) <= threshold_kpa
    stress = (
        pears.load_plot_log_entries(catalog, "swp", "swp")
        .groupBy(*PLOT_DAY_KEYS)
        .agg(F.min("swp").alias("swp"))
    )
    dry_days = (
        pears.average_replicate_sensors(catalog)
        .dropna(subset=[DEPTH, DATE])
        .filter(is_dry)
    )
    return find_consecutive_date_runs(
        pears.join_known_plots(
            dry_days.join(stress, list(PLOT_DAY_KEYS), "left"), catalog
        ),
        ["plot_id", DEPTH],
        DATE,
        F.min(MOISTURE).alias("min_moist"),
        F.min("swp").alias("min_swp"),
    )


def soil_water_deficit(
    spark: SparkSession, data_dir: str, capacity_mm: float = 100.0
) -> DataFrame:
    """Compute each plot's running daily water deficit and the surplus the soil could not hold."""
    net_loss = (
        zeroifnull("eto") - zeroifnull("precip_daily") - zeroifnull("irrigation_amount")
    )
    balances = bounded_running_balance(
        _build_wide_table(spark, data_dir),
        ["plot_id", YEAR],
        DATE,
        net_loss,
        capacity_mm,
    )
    surplus = when(col("balance") < 0, -col("balance")).otherwise(0.0)
    return balances.select(
        "plot_id",
        YEAR,
        DATE,
        col("level").alias("deficit_mm"),
        surplus.alias("surplus_mm"),
    )


def orchard_label_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the training labels on shallow moisture and evapotranspiration, per orchard."""
    cutoff = load_recipe("depth_profile_dataset").train_cutoff
    train_df = _build_wide_table(spark, data_dir).filter(
        col(DATE) <= time_literal(cutoff)
    )
    labelled_df = materialize(
        train_df.select("orchard_id", "moist", "eto", "swp_mpa").dropna()
    )
    fits = fit_grouped_regressions(
        labelled_df, ["orchard_id"], ("moist", "eto"), "swp_mpa"
    )
    return fits.withColumnRenamed("n_rows", "n_labels")
