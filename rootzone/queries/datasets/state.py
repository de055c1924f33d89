"""Export fitted scalers and category dictionaries, and reuse them without refitting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from rootzone.columns import SERIES, SPLIT, SPLITS, TIME_INDEX
from rootzone.functions.text import composite_key
from rootzone.functions.times import calendar_parts
from rootzone.operators.cleaning import union_feeds
from rootzone.operators.encoding import decode, encode
from rootzone.operators.scaling import scale, unscale
from rootzone.plans import fusion, oranges, pooled
from rootzone.plans.datasets import fit_recipe_dictionary, fit_recipe_scaler
from rootzone.plans.recipes import load_recipe
from rootzone.queries.datasets.builds import build_recipe_panel, load_or_build_dataset
from rootzone.sources.catalog import Catalog
from rootzone.sources.exports import export_dataset, export_paths
from rootzone.sources.outputs import OutputFolder
from rootzone.sources.schemas import DAILY_WEATHER_COLUMNS, PROBE_COLUMNS
from rootzone.workspace import resolve_output_folder, run_concurrently

_DAILY_RECIPE = "fusion_daily_dataset"


def _export(state: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Write ``state`` as JSON, overwriting any previous export, and read it back."""
    spark = state.sparkSession
    output = OutputFolder(spark, f"{resolve_output_folder(spark, output_dir)}/{name}")
    with output.replacing() as writer:
        writer.json("state", state)
    return output.read("state")


def scaler_state_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the four-hourly dataset's scaler on its training split and export only the scaler."""
    scaler = fit_recipe_scaler(
        *build_recipe_panel("fusion_subdaily_dataset", spark, data_dir)
    )
    return _export(scaler.coalesce(1), output_dir, "fusion_subdaily_scaler")


def category_dictionary_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and export the depth profile's category dictionary for series and treatments."""
    dictionary = fit_recipe_dictionary(
        *build_recipe_panel("depth_profile_dataset", spark, data_dir)
    )
    return _export(dictionary, output_dir, "depth_profile_dictionary")


def pooled_scaler_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export both crops' scalers under the pooled column names, for unscaling predictions."""
    orange_scaler, pear_scaler = run_concurrently(
        spark,
        lambda: fit_recipe_scaler(*build_recipe_panel(_DAILY_RECIPE, spark, data_dir)),
        lambda: fit_recipe_scaler(
            *build_recipe_panel("depth_profile_dataset", spark, data_dir)
        ),
    )
    return _export(
        pooled.pool_state(orange_scaler, pear_scaler).coalesce(1),
        output_dir,
        "pooled_scaler",
    )


def training_split_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dataset_dir: str | None = None,
    name: str = "depth_profile_dataset",
) -> DataFrame:
    """Export a dataset's splits, scaler and dictionary to fixed paths and return their counts."""
    dataset = load_or_build_dataset([name], spark, data_dir, dataset_dir)
    paths = export_paths(name)

    def summarize_part(part: str, df: DataFrame) -> DataFrame:
        counts = [count("*").alias("n_entries")]
        if part in SPLITS:
            counts += [count_distinct(SERIES).alias("n_series")]
            counts += [count(dataset.notes()["target"]).alias("n_labels")]
        return df.agg(lit(part).alias("part"), lit(paths[part]).alias("path"), *counts)

    exported = export_dataset(dataset, name, resolve_output_folder(spark, output_dir))
    return union_feeds(*(summarize_part(part, df) for part, df in exported.items()))


def apply_saved_state(
    spark: SparkSession, data_dir: str, dataset_dir: str | None = None
) -> DataFrame:
    """Prepare all tree-days for scoring with the daily dataset's saved scaler and dictionary.

    Nothing is refitted. Unseen series and treatments are encoded as null.
    """
    dataset = load_or_build_dataset([_DAILY_RECIPE], spark, data_dir, dataset_dir)
    recipe = load_recipe(_DAILY_RECIPE)
    catalog = Catalog.from_parquet(spark, data_dir)
    features = [*PROBE_COLUMNS, *DAILY_WEATHER_COLUMNS]
    tree_days = (
        fusion.build_daily_table(oranges.probe_readings(catalog), catalog)
        .withColumns(calendar_parts(col("date"), "year"))
        .withColumn(SERIES, composite_key(*recipe.panel.series))
    )
    prepared = scale(
        encode(tree_days, dataset.dictionary(), recipe.encode),
        dataset.scaler(),
        features,
    )
    return prepared.select("tree_id", "date", *recipe.encode, *features)


def restore_original_units(
    spark: SparkSession, data_dir: str, dataset_dir: str | None = None
) -> DataFrame:
    """Decode and unscale the daily dataset using only its saved files."""
    dataset = load_or_build_dataset([_DAILY_RECIPE], spark, data_dir, dataset_dir)
    recipe = load_recipe(_DAILY_RECIPE)
    decoded = decode(dataset.rows(), dataset.dictionary(), recipe.encode)
    return unscale(decoded, dataset.scaler(), recipe.scale).select(
        SPLIT,
        col(SERIES).alias("series_id"),
        TIME_INDEX,
        "date",
        "treatment",
        *recipe.scale,
    )


def pooled_original_units(
    spark: SparkSession, data_dir: str, dataset_dir: str | None = None
) -> DataFrame:
    """Decode and unscale the pooled dataset's shared columns using each crop's fitted state."""
    recipes = ["depth_profile_dataset", "pooled_dataset"]
    dataset = load_or_build_dataset(recipes, spark, data_dir, dataset_dir)
    series_id = col(SERIES).alias("series_id")
    return pooled.decode_and_unscale(dataset.rows(), dataset, pooled.MEASURES).select(
        SPLIT,
        pooled.CROP,
        series_id,
        TIME_INDEX,
        "irrigation_treatment",
        *pooled.MEASURES,
    )
