"""Denormalize the pear study's star schema into one row per plot, depth and day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    count,
    explode,
    get,
    greatest,
    inline_outer,
    isnotnull,
    lit,
)

from rootzone.operators.joins import (
    N_ROWS,
    JoinStrategy,
    attach_all,
    attach_counted,
    choose_join_strategy,
    deduplicate_with_counts,
    join_deduplicated,
    inner_join_lookup,
)
from rootzone.operators.skew import repartition_by_row_count
from rootzone.sources.catalog import Catalog
from rootzone.workspace import materialize

TABLES = (
    "soil_moisture",
    "field_sensor",
    "plot",
    "orchard",
    "station_daily",
    "plot_log",
)

DATE = "measurement_date"
YEAR = "measurement_year"
DEPTH = "depth_cm"
MOISTURE = "avg_moist"
TEMPERATURE = "avg_soil_temp"
PLOT_DAY_KEYS = ("plot_id", DATE)
_GAUGES_DAY_KEYS = ("station_ids", DATE)
TREATMENT_COLUMNS = ("irrigation_treatment", "pruning_treatment")
ORCHARD_TEXT_COLUMNS = ("orchard_name", "soil_text_0to30cm")
LONG_COLUMNS = (
    "orchard_id",
    "plot_id",
    DEPTH,
    YEAR,
    DATE,
    MOISTURE,
    TEMPERATURE,
    *ORCHARD_TEXT_COLUMNS,
    "eto",
    "precip_daily",
    *TREATMENT_COLUMNS,
    "irrigation_amount",
    "swp_mpa",
)


def average_replicate_sensors(catalog: Catalog) -> DataFrame:
    """Average moisture and temperature across known sensors, per plot, depth and day."""
    return (
        inner_join_lookup(
            catalog.table("soil_moisture"), catalog.table("field_sensor"), ["sensor_id"]
        )
        .groupBy("plot_id", DEPTH, DATE)
        .agg(
            F.min(YEAR).alias(YEAR),
            avg("soil_moisture").alias(MOISTURE),
            avg("soil_temp").alias(TEMPERATURE),
            count("*").alias("n_readings"),
        )
    )


def join_known_plots(df: DataFrame, catalog: Catalog) -> DataFrame:
    """Inner join the plot table to add ``orchard_id``, dropping rows with an unknown plot."""
    return df.join(catalog.table("plot").select("plot_id", "orchard_id"), "plot_id")


def daily_means(catalog: Catalog) -> DataFrame:
    """Return the output of :func:`average_replicate_sensors` for known plots."""
    return join_known_plots(average_replicate_sensors(catalog), catalog)


def load_station_records(catalog: Catalog, kind: str, alias: str) -> DataFrame:
    """Load dated station records of one kind, by calendar date, with ``amount`` as ``alias``."""
    return (
        catalog.table("station_daily")
        .filter((col("kind") == kind) & isnotnull(DATE))
        .select("station_id", col(DATE).cast("date"), col("amount").alias(alias))
    )


def load_plot_log_entries(catalog: Catalog, kind: str, alias: str) -> DataFrame:
    """Load dated plot log entries of one kind, by calendar date, with ``amount`` as ``alias``."""
    return (
        catalog.table("plot_log")
        .filter((col("kind") == kind) & isnotnull("logged_at"))
        .select(
            "plot_id",
            col("logged_at").cast("date").alias(DATE),
            col("amount").alias(alias),
        )
    )


def load_evapotranspiration(catalog: Catalog) -> DataFrame:
    """Load daily evapotranspiration. Values are region-wide, so the station ID is dropped."""
    return load_station_records(catalog, "eto", "eto").drop("station_id")


def load_rain_records(catalog: Catalog) -> DataFrame:
    """Load precipitation records by rain gauge and day."""
    return load_station_records(catalog, "precip", "precip_daily")


def join_gauge_allocations(gauge_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Join per-gauge rows to each distinct orchard ``station_ids`` array containing the gauge.

    Many orchards share the same gauges, so the result is far smaller than one keyed by orchard.
    """
    allocations = catalog.table("orchard").select("station_ids").distinct()
    exploded = allocations.withColumn("station_id", explode("station_ids"))
    return exploded.join(gauge_df, "station_id").drop("station_id")


def join_sites(df: DataFrame, catalog: Catalog) -> DataFrame:
    """Inner join the plot and orchard tables to add treatments, text attributes and gauges.

    The join key is ``plot_id``, so a very large orchard does not become a hot key.
    """
    sites = catalog.table("plot").join(
        catalog.table("orchard").drop("vg"), "orchard_id"
    )
    return df.join(sites, "plot_id")


def with_orchard_attributes(df: DataFrame, catalog: Catalog) -> DataFrame:
    """Left join the name and soil description of each plot's orchard."""
    attributes = catalog.table("plot").join(catalog.table("orchard"), "orchard_id")
    return df.join(
        attributes.select("plot_id", *ORCHARD_TEXT_COLUMNS), "plot_id", "left"
    )


def with_evapotranspiration(
    days: DataFrame, catalog: Catalog, attach: JoinStrategy = attach_all
) -> DataFrame:
    """Inner join ``eto`` on date, dropping days without a record."""
    return attach(days, load_evapotranspiration(catalog), [DATE], "inner")


def with_irrigation(
    days: DataFrame, catalog: Catalog, attach: JoinStrategy = attach_all
) -> DataFrame:
    """Left join ``irrigation_amount`` on plot and date."""
    return attach(
        days,
        load_plot_log_entries(catalog, "irrigation", "irrigation_amount"),
        PLOT_DAY_KEYS,
        "left",
    )


def with_labels(
    days: DataFrame, catalog: Catalog, attach: JoinStrategy = attach_all
) -> DataFrame:
    """Left join the manually measured ``swp_mpa`` label on plot and date."""
    return attach(
        days, load_plot_log_entries(catalog, "swp", "swp_mpa"), PLOT_DAY_KEYS, "left"
    )


def with_rain(
    site_days: DataFrame, catalog: Catalog, attach: JoinStrategy = attach_all
) -> DataFrame:
    """Left join ``precip_daily`` from each of the orchard's gauges by date."""
    return attach(
        site_days,
        join_gauge_allocations(load_rain_records(catalog), catalog),
        _GAUGES_DAY_KEYS,
        "left",
    )


def with_treatments(site_days: DataFrame) -> DataFrame:
    """Add the plot's treatments for the year, or nulls. Duplicate years produce one row each."""
    return site_days.select("*", inline_outer(_treatments_for_year()))


def build_long_table(catalog: Catalog) -> DataFrame:
    """Join the star schema, returning one row per combination of matching records.

    Days without evapotranspiration are dropped, and duplicate records fan out the join. Neither is
    corrected here, because the series validation rules are meant to detect both.
    """
    plot_log = catalog.table("plot_log").withColumn(DATE, col("logged_at").cast("date"))
    attach = choose_join_strategy(
        (plot_log, ["kind", *PLOT_DAY_KEYS]),
        (load_evapotranspiration(catalog), [DATE]),
        (join_gauge_allocations(load_rain_records(catalog), catalog), _GAUGES_DAY_KEYS),
    )
    days = join_sites(
        _with_daily_records(average_replicate_sensors(catalog), catalog, attach),
        catalog,
    )
    return with_treatments(with_rain(days, catalog, attach)).select(*LONG_COLUMNS)


def build_deduplicated_long_table(catalog: Catalog) -> DataFrame:
    """Like :func:`build_long_table`, but deduplicated by plot, depth and day, with ``n_rows``.

    A duplicate day invalidates its series, so downstream jobs need only the ``n_rows`` count, not
    the duplicates. The result is partitioned by plot, so series validation, the pivot and the time
    index need no further shuffle. Those steps all run in the same task, so the partition count
    scales with the number of readings to keep task size bounded.
    """
    gauge_days = deduplicate_with_counts(
        load_rain_records(catalog), ["station_id", DATE]
    )
    # Materialize so that Spark knows the table's size and can broadcast it if it is small.
    rain = materialize(
        deduplicate_with_counts(
            join_gauge_allocations(gauge_days, catalog), _GAUGES_DAY_KEYS
        )
    )
    days = average_replicate_sensors(catalog).withColumn(N_ROWS, lit(1))
    days = _with_daily_records(days, catalog, attach_counted)
    n_readings = catalog.query(
        lambda sources: sources.table("soil_moisture").select("sensor_id")
    ).count()
    days = repartition_by_row_count(days, n_readings, "plot_id")
    return (
        join_deduplicated(join_sites(days, catalog), rain, _GAUGES_DAY_KEYS)
        .withColumn("entries", _treatments_for_year())
        .withColumn(N_ROWS, col(N_ROWS) * greatest(array_size("entries"), lit(1)))
        .withColumns({name: get("entries", 0)[name] for name in TREATMENT_COLUMNS})
        .select(*LONG_COLUMNS, N_ROWS)
    )


def _with_daily_records(
    days: DataFrame, catalog: Catalog, attach: JoinStrategy
) -> DataFrame:
    return (
        days.transform(with_evapotranspiration, catalog, attach)
        .transform(with_irrigation, catalog, attach)
        .transform(with_labels, catalog, attach)
    )


def _treatments_for_year() -> Column:
    return F.filter(
        "treatments", lambda treatment: treatment["treatment_year"] == col(YEAR)
    )
