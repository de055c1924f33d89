"""Intermediate steps of the orange pipeline, for tracing dropped, duplicated or modified rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rootzone.operators.cleaning import nullify_below
from rootzone.operators.grids import BinGrid
from rootzone.operators.splits import label_bounds
from rootzone.plans import fusion, oranges
from rootzone.plans.oranges import LABEL, LABEL_FLOOR
from rootzone.queries.oranges.tables import FOUR_HOURS, tree_binned_table
from rootzone.sources.catalog import Catalog
from rootzone.sources.schemas import HALFHOURLY_WEATHER_COLUMNS

_READING_KEYS = ("feed", "file_name", "row_no", "tree_id", "slot")


def readings_with_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each probe reading to its tree's plot. Unregistered trees get a null ``plot_id``."""
    catalog = Catalog.from_parquet(spark, data_dir)
    readings = oranges.probe_readings(catalog).select(*_READING_KEYS)
    return fusion.readings_with_plots(readings, catalog).select(
        *_READING_KEYS, "plot_id"
    )


def readings_with_slot_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each probe reading to all weather rows for its field and slot."""
    catalog = Catalog.from_parquet(spark, data_dir)
    weather = oranges.halfhourly_weather(catalog.table("halfhourly_meteo"))
    joined = fusion.readings_with_weather(oranges.probe_readings(catalog), weather)
    return joined.withColumnRenamed("datetime", "slot").select(
        *_READING_KEYS, "weather_id", *HALFHOURLY_WEATHER_COLUMNS
    )


def bins_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four-hour bins that have both temperature and humidity, as panels require."""
    required_columns = fusion.FusionOptions().required_weather
    return tree_binned_table(spark, data_dir).dropna(subset=list(required_columns))


def bins_with_irrigation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each four-hour bin to its plot's daily irrigation amounts (not prorated; 0 if none)."""
    lines = oranges.irrigation_lines(Catalog.from_parquet(spark, data_dir))
    joined = fusion.with_irrigation(tree_binned_table(spark, data_dir), lines)
    return joined.select("tree_id", "datetime", *oranges.IRRIGATION_KEYS, "irr_mm")


def bins_with_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join four-hour bins to their labels. Only the bin containing noon can be labelled."""
    labels = oranges.labels(Catalog.from_parquet(spark, data_dir))
    labelled = fusion.with_labels(
        tree_binned_table(spark, data_dir), labels, BinGrid(FOUR_HOURS)
    )
    return labelled.select("tree_id", "datetime", "treatment", LABEL)


def tree_days_with_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join tree-days to distinct labels on tree, date and treatment, including outliers."""
    catalog = Catalog.from_parquet(spark, data_dir)
    tree_days = fusion.tree_days(oranges.probe_readings(catalog))
    labelled = fusion.with_labels(tree_days, oranges.labels(catalog))
    return labelled.select("tree_id", "date", "treatment", LABEL)


def tree_days_without_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag and nullify tree-day labels below ``LABEL_FLOOR`` without dropping their rows."""
    tree_days = tree_days_with_labels(spark, data_dir)
    flagged = tree_days.withColumn(
        "was_outlier", (col(LABEL) < LABEL_FLOOR).eqNullSafe(True)
    )
    return nullify_below(flagged, LABEL, LABEL_FLOOR)


def labelled_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last dates with a valid tree-day label, which bound the dataset."""
    bounds = label_bounds("date", col(LABEL) >= LABEL_FLOOR)
    return tree_days_with_labels(spark, data_dir).agg(
        *(b.alias(n) for n, b in bounds.items())
    )
