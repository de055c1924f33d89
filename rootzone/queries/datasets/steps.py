"""Intermediate steps of the pipeline from the daily orange panel to the pooled dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from rootzone.columns import SERIES, SPLIT, TIME_INDEX
from rootzone.operators.encoding import encode
from rootzone.operators.ordering import assign_random_positions
from rootzone.operators.pooling import harmonize_columns
from rootzone.operators.splits import summarize_splits
from rootzone.plans import pooled
from rootzone.plans.datasets import (
    choose_split,
    fit_recipe_dictionary,
    fit_recipe_scaler,
    prepare_dataset,
)
from rootzone.plans.oranges import LABEL
from rootzone.queries.datasets.builds import build, build_recipe_panel

_DAILY = "fusion_daily_dataset"
_HOLDOUT = "fusion_holdout_dataset"


def series_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and labels per tree-year in the daily panel."""
    panel, _ = build_recipe_panel(_DAILY, spark, data_dir)
    counts = [count("*").alias("n_rows"), count(LABEL).alias("n_labels")]
    return panel.rows.groupBy(SERIES).agg(*counts)


def encoded_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unscaled daily panel with series and treatments encoded as integers."""
    panel, recipe = build_recipe_panel(_DAILY, spark, data_dir)
    return encode(panel.rows, fit_recipe_dictionary(panel, recipe), recipe.encode)


def panel_split_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the daily panel at the time cutoff, showing which split retains each label."""
    panel, recipe = build_recipe_panel(_DAILY, spark, data_dir)
    split_df = choose_split(panel, recipe).assign(panel.rows)
    return split_df.select(SPLIT, SERIES, TIME_INDEX, "date", LABEL)


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, series and labels per split without building the dataset."""
    return summarize_splits(panel_split_by_time(spark, data_dir), LABEL)


def shuffled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each field's series in the seeded random order used for holdout split assignment."""
    panel, recipe = build_recipe_panel(_HOLDOUT, spark, data_dir)
    return assign_random_positions(
        panel.rows, ["field_id"], SERIES, recipe.holdout.seed, "turn"
    )


def panel_split_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row of the daily panel to a split, holding out one field."""
    panel, recipe = build_recipe_panel(_HOLDOUT, spark, data_dir)
    split_df = choose_split(panel, recipe).assign(panel.rows)
    return split_df.select(SPLIT, SERIES, TIME_INDEX, "field_id", LABEL)


def training_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scaled column's range in the daily training split and whether it has nulls."""
    return fit_recipe_scaler(*build_recipe_panel(_DAILY, spark, data_dir))


def orange_side_of_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the scaled daily dataset to the pooled schema, with its two missing-value indicators."""
    dataset = prepare_dataset(*build_recipe_panel(_DAILY, spark, data_dir))
    harmonized = harmonize_columns(
        dataset.rows, pooled.RENAMES, pooled.MOISTURE_COLUMNS
    )
    return harmonized.select(SPLIT, SERIES, TIME_INDEX, *pooled.SHARED_COLUMNS)


def pear_side_of_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the depth profile dataset and read the pooled columns from its three saved splits."""
    return pooled.select_shared_columns(
        build(["depth_profile_dataset"], spark, data_dir)
    )
