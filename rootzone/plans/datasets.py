"""Build a dataset from a recipe: build the panel, then split, encode, scale and write it."""

from dataclasses import replace
from functools import partial
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, isnull, when

from rootzone import files
from rootzone.columns import SERIES, TIME_INDEX
from rootzone.functions.logic import with_pushdown_barrier
from rootzone.operators.encoding import encode, fit_dictionary
from rootzone.operators.ordering import get_first_row_candidates, position
from rootzone.operators.scaling import fit_scaler, scale
from rootzone.operators.skew import get_max_task_rows
from rootzone.operators.splits import HoldoutSplit, TimeSplit
from rootzone.plans import depth, fusion, lineage, pooled
from rootzone.plans.panel import Panel
from rootzone.plans.pears import MOISTURE
from rootzone.plans.recipes import Recipe
from rootzone.sources.catalog import Catalog
from rootzone.sources.datasets import Dataset, StoredDataset
from rootzone.workspace import materialize, run_concurrently, staging_scope


def build_dataset(catalog: Catalog, recipe: Recipe, output_dir: str) -> StoredDataset:
    """Build one recipe and write it to ``output_dir/<name>``, overwriting existing output."""
    with staging_scope():
        return DatasetBuilder(catalog).build(recipe, output_dir)


class DatasetBuilder:
    """Thread-safe builder for datasets that share a catalog.

    Panels and parsed probe files are cached, so each is computed only once across the recipes
    that use it.
    """

    def __init__(self, catalog: Catalog, keep_rejects: bool = True):
        self._catalog = catalog
        self._keep_rejects = keep_rejects
        self._located: dict[str, Catalog] = {}
        self._sources: dict[str, Catalog] = {}
        self._panels: dict[str, Panel] = {}
        self._probe_lines: dict[str, DataFrame] = {}
        self._locks: dict[str, Lock] = {}

    def catalog(self, recipe: Recipe) -> Catalog:
        """Merge the base catalog with tables at the recipe's locations, which take precedence."""
        if (cache_key := repr(recipe.locations)) not in self._located:
            self._located.setdefault(
                cache_key, recipe.locations.open(self._catalog.spark)
            )
        return self._catalog | self._located[cache_key]

    def sources(self, recipe: Recipe) -> Catalog:
        """Return the recipe's sources, opening and validating them on first use."""
        if (cache_key := repr(recipe)) not in self._sources:
            self._sources[cache_key] = recipe.open_sources(
                self.catalog(recipe).with_fixed_deliveries()
            )
        return self._sources[cache_key]

    def panel(self, recipe: Recipe) -> Panel:
        """Return the recipe's cleaned panel, before splitting, encoding or scaling."""
        catalog = self.sources(recipe)
        options = recipe.panel
        cache_key = repr((options, recipe.sources, recipe.locations))
        materialize_lines = partial(self._stored_lines, recipe)
        with self._locks.setdefault(cache_key, Lock()):
            if cache_key not in self._panels:
                self._panels[cache_key] = (
                    depth.build_panel(catalog, options)
                    if isinstance(options, depth.DepthOptions)
                    else fusion.build_panel(
                        catalog, options, self._keep_rejects, materialize_lines
                    )
                )
        if recipe.water_content is None:
            return self._panels[cache_key]
        moisture_columns = options.measure_columns(MOISTURE)
        return depth.convert_panel_to_water_content(
            self._panels[cache_key], catalog, moisture_columns, recipe.water_content
        )

    def build(self, recipe: Recipe, output_dir: str, **notes: Any) -> StoredDataset:
        """Build and write the recipe's dataset, saving ``notes`` as metadata."""
        spark = self._catalog.spark
        pear_dataset = None
        if recipe.pool_with:
            pear_dataset = StoredDataset(
                spark, files.resolve(output_dir, recipe.pool_with.dataset)
            )
            pooled.validate_pear_dataset(pear_dataset)
        panel = self.panel(recipe)
        if recipe.lineage:
            split_df = choose_split(panel, recipe).assign(panel.rows)
            parsed_lines = self._probe_lines.get(_lines_cache_key(recipe))
            lineage_df = lineage.source_lineage(
                self.sources(recipe), split_df, parsed_lines
            )
            panel = replace(
                panel, findings={**panel.findings, lineage.LINEAGE_FINDING: lineage_df}
            )
        dataset = prepare_dataset(panel, recipe, in_ranges=True)
        if pear_dataset:
            dataset = pooled.pool(dataset, pear_dataset)
        stored_dataset = StoredDataset(spark, files.resolve(output_dir, recipe.name))
        stored_dataset.write(dataset, target=recipe.stored_target, **notes)
        return stored_dataset

    def _stored_lines(self, recipe: Recipe, lines: DataFrame) -> DataFrame:
        """Return the recipe's cached probe lines, materializing ``lines`` on a cache miss."""
        cache_key = _lines_cache_key(recipe)
        with self._locks.setdefault(cache_key, Lock()):
            if cache_key not in self._probe_lines:
                self._probe_lines[cache_key] = materialize(lines)
        return self._probe_lines[cache_key]


def _lines_cache_key(recipe: Recipe) -> str:
    layout = (recipe.panel.extra_probes, recipe.panel.undeclared)
    return repr((layout, recipe.sources, recipe.locations))


def prepare_dataset(panel: Panel, recipe: Recipe, in_ranges: bool = False) -> Dataset:
    """Split, encode (fit on all rows) and scale (fit on training rows only) the panel.

    With ``in_ranges``, rows are range-partitioned for storage before a time split duplicates them.
    """
    splitter = choose_split(panel, recipe)
    dictionary, scaler = run_concurrently(
        panel.rows.sparkSession,
        lambda: fit_recipe_dictionary(panel, recipe),
        lambda: fit_scaler(panel.rows.filter(splitter.is_train()), recipe.scale),
    )
    in_ranges &= isinstance(splitter, TimeSplit)
    if in_ranges:
        df = splitter.assign(_encode_and_range_partition(panel, recipe, dictionary))
    else:
        df = encode(splitter.assign(panel.rows), dictionary, recipe.encode)
    df = scale(df, scaler, recipe.scale).select(recipe.column_order(df.columns))
    metadata = (panel.counts, panel.findings, recipe.to_mapping())
    return Dataset(df, scaler, dictionary, *metadata, in_ranges)


def _can_defer_time_index(panel: Panel, recipe: Recipe) -> bool:
    """Return whether the time index can be computed after encoding.

    Encoding changes sort order, so the index cannot be deferred if it involves an encoded column.
    """
    return panel.draft is not None and {TIME_INDEX, *panel.indexed_by}.isdisjoint(
        recipe.encode
    )


def _encode_and_range_partition(
    panel: Panel, recipe: Recipe, dictionary: DataFrame
) -> DataFrame:
    """Encode and range-partition the panel, reusing the shuffle for any deferred time index.

    A series too large for one task is already indexed, and is split into blocks by that index.
    """
    if not _can_defer_time_index(panel, recipe):
        return encode(panel.rows, dictionary, recipe.encode).repartitionByRange(
            SERIES, TIME_INDEX
        )
    block_id = floor(col(TIME_INDEX) / get_max_task_rows(dictionary.sparkSession))
    row_position = position([SERIES, "_block"], panel.indexed_by)
    time_index = when(isnull(TIME_INDEX), row_position).otherwise(col(TIME_INDEX))
    return (
        encode(panel.draft, dictionary, recipe.encode)
        .withColumn("_block", with_pushdown_barrier(block_id))
        .repartitionByRange(SERIES, "_block")
        .withColumn(TIME_INDEX, time_index)
        .select(panel.rows.columns)
    )


def fit_recipe_dictionary(panel: Panel, recipe: Recipe) -> DataFrame:
    """Fit the recipe's encoding dictionary without computing a time index just for ordering."""
    if TIME_INDEX not in panel.order or not _can_defer_time_index(panel, recipe):
        return fit_dictionary(panel.rows, recipe.encode, panel.order)
    series_keys = [name for name in panel.order if name != TIME_INDEX]
    candidates_df = get_first_row_candidates(
        panel.draft, [*recipe.encode, *series_keys], panel.indexed_by[0]
    )
    return fit_dictionary(
        candidates_df, recipe.encode, [*series_keys, *panel.indexed_by]
    )


def fit_recipe_scaler(panel: Panel, recipe: Recipe) -> DataFrame:
    """Fit the recipe's scaler on the training rows."""
    return fit_scaler(
        panel.rows.filter(choose_split(panel, recipe).is_train()), recipe.scale
    )


def choose_split(panel: Panel, recipe: Recipe) -> TimeSplit | HoldoutSplit:
    """Return the recipe's split strategy."""
    if recipe.holdout is None:
        return TimeSplit(recipe.panel.time, recipe.train_cutoff, recipe.target)
    column = recipe.holdout.column
    value = recipe.holdout.value
    if value is None:
        (min_value,) = panel.rows.agg(F.min(column).cast("string")).first()
        return HoldoutSplit(column, min_value, recipe.holdout.seed)
    return HoldoutSplit(column, str(value), recipe.holdout.seed)
