"""Profiling reports and look-back examples for the splits of a built dataset."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnull, lag

from rootzone.columns import SERIES, SPLIT, TIME_INDEX
from rootzone.plans import pooled
from rootzone.plans.examples import StoredExamples
from rootzone.plans.recipes import load_recipe
from rootzone.queries.datasets.builds import (
    fusion_subdaily_dataset,
    pooled_dataset,
    load_or_build_dataset,
)
from rootzone.workspace import resolve_output_folder

# Scaled values beyond this magnitude are outside the training range, allowing for rounding error.
_SCALED_RANGE_LIMIT = 1.000000001


def lookback_window_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dataset_dir: str | None = None,
    name: str = "fusion_subdaily_dataset",
    window: timedelta = timedelta(hours=120),
    bin_width: timedelta = timedelta(hours=4),
    features: Sequence[str] | None = None,
) -> DataFrame:
    """Write one fixed-length example per label of a sub-daily dataset, and return the time steps.

    Reads the dataset at ``dataset_dir`` if given, or builds it from the recipe ``name``.
    ``features`` defaults to the recipe's scaled columns, excluding the target.
    """
    recipe = load_recipe(name)
    if features is None:
        features = [column for column in recipe.scale if column != recipe.target]
    examples = StoredExamples(
        spark, f"{resolve_output_folder(spark, output_dir)}/{recipe.name}_examples"
    )
    dataset = load_or_build_dataset([name], spark, data_dir, dataset_dir)
    examples.write(dataset, features, window, bin_width)
    return examples.steps()


def split_series_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each four-hourly series by split, including gaps not visible in the time index."""
    recipe = load_recipe("fusion_subdaily_dataset")
    keys = [SPLIT, SERIES, "tree_id", "year"]
    bins = (
        fusion_subdaily_dataset(spark, data_dir)
        .groupBy(*keys, "datetime")
        .agg(
            count("*").alias("n_rows"),
            count(recipe.target).alias("n_labels"),
            F.min(TIME_INDEX).alias("first_idx"),
            F.max(TIME_INDEX).alias("last_idx"),
        )
    )
    previous_time = lag("datetime").over(Window.partitionBy(*keys).orderBy("datetime"))
    return (
        bins.withColumn(
            "after_hole", col("datetime") - previous_time > recipe.panel.bin_width
        )
        .groupBy(*keys)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_labels").alias("n_labels"),
            F.min("first_idx").alias("first_idx"),
            F.max("last_idx").alias("last_idx"),
            count_if("after_hole").alias("n_holes"),
            F.sum(col("n_rows") - 1).alias("n_repeats"),
        )
    )


def split_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile pooled measures by crop and split: min, max, mean, null and out-of-range counts."""
    return (
        pooled_dataset(spark, data_dir)
        .unpivot([pooled.CROP, SPLIT], pooled.MEASURES, "column_name", "value")
        .groupBy(pooled.CROP, SPLIT, "column_name")
        .agg(
            count("*").alias("n_rows"),
            count_if(isnull("value")).alias("n_null"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            avg("value").alias("mean_value"),
            count_if(F.abs("value") > _SCALED_RANGE_LIMIT).alias("n_outside"),
        )
    )
