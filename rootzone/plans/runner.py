"""Run multiple recipes as a single resumable job."""

import logging
import uuid
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rootzone import files
from rootzone.errors import RecipeError
from rootzone.operators.cleaning import union_feeds
from rootzone.operators.splits import summarize_splits
from rootzone.plans import pooled
from rootzone.plans.datasets import DatasetBuilder
from rootzone.plans.recipes import Recipe
from rootzone.sources.catalog import Catalog
from rootzone.sources.datasets import StoredDataset
from rootzone.workspace import run_concurrently, staging_scope

log = logging.getLogger(__name__)

_PROGRESS_FILE = "_run.json"


def run_recipes(
    catalog: Catalog, recipes: Sequence[Recipe], output_dir: str, resume: bool = True
) -> dict[str, StoredDataset]:
    """Build all recipes under ``output_dir``, and return their datasets by name.

    All recipes are validated before any is built. Independent builds run concurrently, and pooled
    recipes run after their upstream datasets. If the previous run in this directory was
    interrupted, its completed datasets are reused as long as their recipe, SQL and source files are
    unchanged. Everything else is rebuilt, including datasets whose sources cannot be fingerprinted.
    Nothing is reused if the previous run completed or ``resume`` is false.
    """
    spark = catalog.spark
    builder = DatasetBuilder(catalog)
    _check_names(spark, recipes, output_dir)

    def fingerprint_and_validate(recipe: Recipe) -> tuple[str, str | None]:
        """Fingerprint before opening the sources, so the next run detects mid-run changes."""
        fingerprint = recipe.fingerprint(builder.catalog(recipe))
        builder.sources(recipe)
        return recipe.name, fingerprint

    fingerprints = dict(
        run_concurrently(
            spark, *(partial(fingerprint_and_validate, recipe) for recipe in recipes)
        )
    )
    progress_file = files.resolve(output_dir, _PROGRESS_FILE)
    unfinished_run_id = (
        files.read_json(spark, progress_file).get("unfinished") if resume else None
    )
    run_id = unfinished_run_id or uuid.uuid4().hex
    files.write_json(spark, progress_file, {"unfinished": run_id})

    def get_dataset(path: str) -> StoredDataset:
        return StoredDataset(spark, files.resolve(output_dir, path))

    def build(recipe: Recipe) -> None:
        origin = {"run": run_id, "inputs": fingerprints[recipe.name]}
        if recipe.pool_with:
            origin["pooled_with"] = get_dataset(recipe.pool_with.dataset).build_id()
        if origin["inputs"] and _origin(get_dataset(recipe.name)) == origin:
            log.info("Keeping %s, which this run has already built", recipe.name)
        else:
            builder.build(recipe, output_dir, origin=origin)

    def prepare_panel(recipe: Recipe) -> None:
        if _origin(get_dataset(recipe.name)).get("run") != run_id:
            builder.panel(recipe)

    with staging_scope():
        run_concurrently(
            spark,
            *(partial(prepare_panel if r.pool_with else build, r) for r in recipes)
        )
        run_concurrently(spark, *(partial(build, r) for r in recipes if r.pool_with))
    files.write_json(spark, progress_file, {"finished": run_id})
    return {recipe.name: get_dataset(recipe.name) for recipe in recipes}


def summarize(
    recipes: Sequence[Recipe], datasets: Mapping[str, StoredDataset]
) -> DataFrame:
    """Count the stored rows, series and labels by recipe and split."""

    def summarize_recipe(recipe: Recipe) -> DataFrame:
        summary = summarize_splits(datasets[recipe.name].rows(), recipe.stored_target)
        return summary.select(lit(recipe.name).alias("recipe"), "*")

    return union_feeds(*map(summarize_recipe, recipes))


def _origin(dataset: StoredDataset) -> dict[str, str]:
    return dataset.notes().get("origin", {}) if dataset.is_complete() else {}


def _check_names(
    spark: SparkSession, recipes: Sequence[Recipe], output_dir: str
) -> None:
    output_paths = {files.resolve(output_dir, recipe.name) for recipe in recipes}
    if not recipes or len(output_paths) < len(recipes):
        raise RecipeError("Give at least one recipe, and no two of the same name")
    for recipe in recipes:
        upstream_path = recipe.pool_with and files.resolve(
            output_dir, recipe.pool_with.dataset
        )
        if upstream_path and upstream_path not in output_paths:
            pooled.validate_pear_dataset(StoredDataset(spark, upstream_path))
