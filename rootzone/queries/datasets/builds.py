"""End-to-end jobs for the built-in recipes. Each writes its dataset and returns the stored rows."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rootzone.functions.times import time_literal
from rootzone.operators.cleaning import union_feeds
from rootzone.operators.splits import summarize_splits
from rootzone.plans.datasets import DatasetBuilder, build_dataset
from rootzone.plans.panel import Panel
from rootzone.plans.recipes import Recipe, load_recipe
from rootzone.plans.runner import run_recipes, summarize
from rootzone.sources.catalog import Catalog
from rootzone.sources.datasets import StoredDataset
from rootzone.workspace import materialize, resolve_output_folder

# Recipes included in a full refresh, mapped to their loaders.
STANDARD_RECIPES = {
    "depth_profile_dataset": "depth",
    "depth_profile_vwc_dataset": "depth",
    "fusion_daily_dataset": "fusion",
    "fusion_subdaily_dataset": "fusion",
    "pooled_dataset": "fusion",
    "pooled_vwc_dataset": "fusion",
}


def build(
    recipes: Sequence[str],
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
) -> StoredDataset:
    """Run the named recipes over the tables in ``data_dir``, and return the last one's dataset."""
    catalog = Catalog.from_parquet(spark, data_dir)
    loaded_recipes = [*map(load_recipe, recipes)]
    return run_recipes(
        catalog, loaded_recipes, resolve_output_folder(spark, output_dir)
    )[loaded_recipes[-1].name]


def load_or_build_dataset(
    recipes: Sequence[str], spark: SparkSession, data_dir: str, dataset_dir: str | None
) -> StoredDataset:
    """Load the dataset at ``dataset_dir`` if given, or build ``recipes`` in a temp directory."""
    return (
        StoredDataset(spark, dataset_dir)
        if dataset_dir
        else build(recipes, spark, data_dir)
    )


def build_from_recipe(
    recipe: str, spark: SparkSession, output_dir: str | None = None
) -> StoredDataset:
    """Build a dataset from a recipe file that specifies all of its source locations."""
    loaded_recipe = load_recipe(recipe)
    empty_catalog = Catalog.from_frames(spark)
    return run_recipes(
        empty_catalog, [loaded_recipe], resolve_output_folder(spark, output_dir)
    )[loaded_recipe.name]


def build_recipe_panel(
    recipe: str, spark: SparkSession, data_dir: str
) -> tuple[Panel, Recipe]:
    """Build a recipe's panel and return it with the recipe, for jobs that write no dataset."""
    builder = DatasetBuilder(Catalog.from_parquet(spark, data_dir), keep_rejects=False)
    loaded_recipe = load_recipe(recipe)
    return builder.panel(loaded_recipe), loaded_recipe


def depth_profile_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build scaled train, val and test rows per pear plot and day, pivoted by depth."""
    return build(["depth_profile_dataset"], spark, data_dir, output_dir).rows()


def depth_profile_vwc_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the depth profile with water potential converted to water content before scaling."""
    return build(["depth_profile_vwc_dataset"], spark, data_dir, output_dir).rows()


def depth_long_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the pear dataset in long format, with one series per plot, depth and year."""
    return build(["depth_long_dataset"], spark, data_dir, output_dir).rows()


def depth_holdout_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the depth profile, splitting a held-out orchard's plot-years into val and test."""
    return build(["depth_holdout_dataset"], spark, data_dir, output_dir).rows()


def fusion_daily_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build scaled train, val and test rows per orange tree and day."""
    return build(["fusion_daily_dataset"], spark, data_dir, output_dir).rows()


def fusion_subdaily_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build scaled train, val and test rows per orange tree and four-hour bin."""
    return build(["fusion_subdaily_dataset"], spark, data_dir, output_dir).rows()


def fusion_unaggregated_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build scaled train, val and test rows without aggregating the probe readings."""
    return build(["fusion_unaggregated_dataset"], spark, data_dir, output_dir).rows()


def fusion_holdout_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the daily orange dataset, splitting a held-out field's tree-years into val and test."""
    return build(["fusion_holdout_dataset"], spark, data_dir, output_dir).rows()


def pooled_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pool both crops under one schema. The pear dataset is written first, then read back."""
    return build(
        ["depth_profile_dataset", "pooled_dataset"], spark, data_dir, output_dir
    ).rows()


def pooled_vwc_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pool both crops, converting pear moisture to water content to match the orange data."""
    recipes = ["depth_profile_vwc_dataset", "pooled_vwc_dataset"]
    return build(recipes, spark, data_dir, output_dir).rows()


def custom_recipe_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    recipe: str = "custom_recipe_dataset",
) -> DataFrame:
    """Build a dataset from a custom recipe file, defaulting to the built-in example."""
    return build([recipe], spark, data_dir, output_dir).rows()


def run_all_recipes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    recipes: Mapping[str, str] = STANDARD_RECIPES,
) -> DataFrame:
    """Run ``recipes`` (name to loader) as one resumable job, and return counts per split."""
    loaded_recipes = [load_recipe(name, loader) for name, loader in recipes.items()]
    catalog = Catalog.from_parquet(spark, data_dir)
    return summarize(
        loaded_recipes,
        run_recipes(catalog, loaded_recipes, resolve_output_folder(spark, output_dir)),
    )


def dataset_rebuild_after_late_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_build_at: datetime = datetime(2010, 7, 1),
) -> DataFrame:
    """Summarize the daily dataset as of ``first_build_at`` and after a rebuild with late files.

    Late-arriving files can change the label date range, the encodings and the training ranges, so
    the second build fully overwrites the data and fitted state rather than appending.
    """
    catalog = Catalog.from_parquet(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)
    recipe = load_recipe("fusion_daily_dataset")
    on_time_files = catalog.table("csv_files").filter(
        col("delivered_at") < time_literal(first_build_at)
    )
    date_range_aggs = [
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    ]

    def build_and_summarize(build_name: str, sources: Catalog) -> DataFrame:
        summary = summarize_splits(
            build_dataset(sources, recipe, output_path).rows(),
            recipe.target,
            *date_range_aggs
        )
        return summary.select(lit(build_name).alias("build"), "*")

    first_summary = materialize(
        build_and_summarize("first", catalog.with_tables(csv_files=on_time_files))
    )
    return union_feeds(first_summary, build_and_summarize("second", catalog))
