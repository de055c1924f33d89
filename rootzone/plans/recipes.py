"""Recipes: complete dataset configurations, validated before any processing starts."""

import hashlib
import json
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from importlib import resources
from importlib.resources.abc import Traversable
from pathlib import Path
from typing import Any
from urllib.parse import urlsplit

from rootzone import files
from rootzone.columns import SERIES, SPLIT, SPLITS, TIME_INDEX, TRAIN
from rootzone.errors import RecipeError, SourceError
from rootzone.options import Options
from rootzone.plans import pooled
from rootzone.plans.depth import DepthOptions, WaterContentOptions
from rootzone.plans.fusion import FusionOptions
from rootzone.sources.catalog import Catalog
from rootzone.sources.locations import PATH_LISTS, Locations
from rootzone.sources.schemas import SCHEMAS, require_columns
from rootzone.sources.sql import SqlQuery

LOADERS = {options.loader: options for options in (DepthOptions, FusionOptions)}

_BUILTIN_RECIPES_DIR = resources.files("rootzone") / "recipes"


@dataclass(frozen=True)
class Holdout(Options):
    """Hold out the rows where ``column`` equals ``value``, which defaults to the column minimum."""

    column: str
    value: str | int | None = None
    seed: int = 42


@dataclass(frozen=True)
class PoolWith(Options):
    """Paths to the three stored splits of the depth-profile dataset to pool with.

    Each path has the form ``<dataset folder>/<split>`` and refers to that split of the current
    build. Relative paths are resolved against the output directory.
    """

    train: str
    val: str
    test: str

    @property
    def dataset(self) -> str:
        """The dataset directory, which contains the splits and the fitted state."""
        return self.train.removesuffix(f"/{TRAIN}")

    def check(self) -> None:
        """Validate that the paths are splits of one dataset, and so share the same scaling."""
        for split in SPLITS:
            if getattr(self, split) != f"{self.dataset}/{split}":
                raise RecipeError(f"pool_with.{split} must be <dataset folder>/{split}")


@dataclass(frozen=True)
class Recipe(Options):
    """Configuration for building one dataset.

    ``locations`` specifies where to read sources that the caller does not supply. ``sources``
    overrides source tables with SQL before the loader reads them, and ``panel`` holds the loader's
    options. With ``lineage``, the build also records how much each source contributed.

    Rows are split at ``train_cutoff``, unless ``holdout`` is set. The ``encode`` columns become
    integer codes and the ``scale`` columns are scaled by their training range. ``leading`` columns
    come first in the output, after the split, series and time index.
    """

    name: str
    panel: DepthOptions | FusionOptions
    target: str
    train_cutoff: datetime | None = None
    holdout: Holdout | None = None
    scale: tuple[str, ...] = ()
    encode: tuple[str, ...] = ()
    leading: tuple[str, ...] = ()
    sources: Mapping[str, SqlQuery] = field(default_factory=dict)
    water_content: WaterContentOptions | None = None
    pool_with: PoolWith | None = None
    locations: Locations = Locations()
    lineage: bool = False

    def check(self) -> None:
        """Raise ``RecipeError`` on invalid or conflicting options."""
        if not self.name.replace("_", "").replace("-", "").isalnum():
            raise RecipeError(
                f"A name has only letters, digits, _ and -, unlike {self.name!r}"
            )
        if self.train_cutoff is None and self.holdout is None:
            raise RecipeError("A recipe needs a train_cutoff or a holdout")
        columns = [*self.scale, *self.encode, TIME_INDEX, self.panel.time]
        if len(set(columns)) < len(columns):
            raise RecipeError(
                "A column is scaled or encoded at most once, and a time not at all"
            )
        if unknown_tables := sorted(set(self.sources) - set(SCHEMAS)):
            raise RecipeError(
                f"sources can only redefine {sorted(SCHEMAS)}, not {unknown_tables}"
            )
        if self.water_content and not isinstance(self.panel, DepthOptions):
            raise RecipeError("water_content needs the depth loader")
        if self.pool_with and not isinstance(self.panel, FusionOptions):
            raise RecipeError("pool_with needs the fusion loader")
        if self.lineage and not (
            isinstance(self.panel, FusionOptions) and self.panel.is_daily
        ):
            raise RecipeError("lineage needs the fusion loader with daily weather")
        if self.pool_with and not {SERIES, "treatment"} <= set(self.encode):
            raise RecipeError(f"pool_with needs {SERIES} and treatment to be encoded")

    @property
    def stored_target(self) -> str:
        """The name of the target column in the stored dataset."""
        return (
            pooled.RENAMES.get(self.target, self.target)
            if self.pool_with
            else self.target
        )

    def open_sources(self, catalog: Catalog) -> Catalog:
        """Return the catalog with SQL overrides applied, validating required tables and columns."""
        overrides = {name: sql.run(catalog) for name, sql in self.sources.items()}
        for name, table in overrides.items():
            require_columns(table.schema, name)
        catalog = catalog.with_tables(**overrides)
        catalog.require(self._tables(catalog))
        required_columns = {self.target, *self.scale, *self.encode, *self.leading}
        if self.holdout:
            required_columns.add(self.holdout.column)
        if self.water_content:
            required_columns.add(self.water_content.site)
        if missing_columns := sorted(
            required_columns - set(self.panel.columns(catalog))
        ):
            raise RecipeError(
                f"The panel of {self.name} has no columns {missing_columns}"
            )
        return catalog

    def fingerprint(self, catalog: Catalog) -> str | None:
        """Hash the recipe, its SQL and its source files; None if a source has no fingerprint."""
        queries = [
            *self.sources.values(),
            *filter(None, [getattr(self.panel, "sql", None)]),
        ]
        tables = set(self._tables(catalog)) - self.sources.keys()
        tables |= {table for query in queries for table in query.tables(catalog)}
        if (source_fingerprint := catalog.fingerprint(tables)) is None:
            return None
        inputs = [
            self.to_mapping(),
            source_fingerprint,
            *(query.statement(catalog) for query in queries),
        ]
        return hashlib.sha256(json.dumps(inputs).encode()).hexdigest()

    def to_mapping(self) -> dict[str, Any]:
        """Serialize to the format that :func:`load_recipe` reads, omitting any database URL."""
        locations = self.locations.without_secrets().to_mapping()
        return super().to_mapping() | {
            "loader": self.panel.loader,
            "locations": locations,
        }

    def _tables(self, catalog: Catalog) -> list[str]:
        needs_orchards = self.water_content and self.water_content.curves is None
        return [*self.panel.tables(catalog), *(["orchard"] if needs_orchards else [])]

    def column_order(self, columns: list[str]) -> list[str]:
        """Return ``columns`` in output order, with the key and ``leading`` columns first."""
        return list(dict.fromkeys([SPLIT, SERIES, TIME_INDEX, *self.leading, *columns]))


def list_builtin_recipes() -> list[str]:
    """Return the sorted names of the built-in recipes."""
    names = (entry.name for entry in _BUILTIN_RECIPES_DIR.iterdir())
    return sorted(
        name.removesuffix(".toml") for name in names if name.endswith(".toml")
    )


def load_recipe(source: str, loader: str | None = None) -> Recipe:
    """Load a built-in recipe by name, or a recipe from a TOML, JSON or YAML file.

    A file may inherit from another recipe with ``extends`` and specify only its overrides.
    ``loader`` is the expected loader type; it is required only if the file does not specify one.
    """
    config = _read_with_parents(source, Path())
    recipe_loader = config.pop("loader", loader)
    for loader_name in (recipe_loader, loader or recipe_loader):
        if loader_name not in tuple(LOADERS):
            raise RecipeError(
                f"Unknown loader {loader_name!r}; choose from {sorted(LOADERS)}"
            )
    if loader not in (None, recipe_loader):
        raise RecipeError(
            f"{source} is a recipe for the {recipe_loader} loader, not for {loader}"
        )
    return Recipe.from_mapping(
        {**config, "panel": LOADERS[recipe_loader].from_mapping(config["panel"])}
    )


def _read_with_parents(
    source: str, base_dir: Traversable, visited: tuple[str, ...] = ()
) -> dict[str, Any]:
    """Read a config over its parent's: ``panel`` is merged by key, other values are replaced."""
    if source in visited:
        raise RecipeError(f"{source} extends itself")
    if source in list_builtin_recipes():
        base_dir = _BUILTIN_RECIPES_DIR
        file = _BUILTIN_RECIPES_DIR / f"{source}.toml"
    elif (file := base_dir / str(source)).is_file():
        base_dir = file.parent
    else:
        raise RecipeError(
            f"{source} is neither a file nor one of {list_builtin_recipes()}"
        )
    config = _inline_sql_files(_parse(file), base_dir)
    if not isinstance(config, Mapping) or not isinstance(
        config.setdefault("panel", {}), Mapping
    ):
        raise RecipeError(f"{source} and its panel must be a table of options each")
    if isinstance(config.get("locations"), Mapping):
        config["locations"] = _resolve_relative_paths(
            config["locations"], Path(str(base_dir)).resolve()
        )
    if "extends" not in config:
        return config
    parent = _read_with_parents(config.pop("extends"), base_dir, (*visited, source))
    return {**parent, **config, "panel": {**parent["panel"], **config["panel"]}}


def _parse(file: Traversable) -> dict[str, Any]:
    text = file.read_text(encoding="utf-8")
    try:
        if file.name.endswith((".yml", ".yaml")):
            return _parse_yaml(text)
        return json.loads(text) if file.name.endswith(".json") else tomllib.loads(text)
    except ValueError as error:
        raise RecipeError(f"Cannot read {file.name}: {error}") from error


def _parse_yaml(text: str) -> dict[str, Any]:
    try:
        import yaml
    except ImportError as error:
        raise RecipeError("YAML recipes need the PyYAML package") from error
    try:
        return yaml.safe_load(text) or {}
    except yaml.YAMLError as error:
        raise ValueError(error) from error


def _resolve_relative_paths(
    locations: Mapping[str, Any], base_dir: Path
) -> dict[str, Any]:
    """Resolve relative paths in ``locations`` against the recipe's directory."""

    def resolve_path(path: Any) -> Any:
        return files.resolve(str(base_dir), path) if isinstance(path, str) else path

    return {
        key: (
            [*map(resolve_path, value)]
            if key in PATH_LISTS and isinstance(value, list)
            else value
        )
        for key, value in locations.items()
    }


def _inline_sql_files(value: Any, base_dir: Traversable) -> Any:
    """Inline SQL files relative to ``base_dir``, so that their text is part of the recipe."""
    if not isinstance(value, Mapping):
        return value
    if not isinstance(filename := value.get("file"), str) or urlsplit(filename).scheme:
        return {key: _inline_sql_files(item, base_dir) for key, item in value.items()}
    if not (base_dir / filename).is_file():
        raise SourceError(f"There is no SQL file {filename} beside the recipe")
    return {
        **value,
        "file": None,
        "text": (base_dir / filename).read_text(encoding="utf-8-sig"),
    }
