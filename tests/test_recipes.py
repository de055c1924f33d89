"""Tests for loading recipes and validating them before execution."""

import json
from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest

from rootzone.errors import RecipeError, SourceError
from rootzone.options import parse_duration
from rootzone.plans.depth import DepthOptions
from rootzone.plans.fusion import FusionOptions
from rootzone.plans.recipes import Recipe, load_recipe, list_builtin_recipes
from rootzone.plans.runner import run_recipes
from rootzone.sources.catalog import Catalog

SPLIT_PATHS = {split: f"pears/{split}" for split in ("train", "val", "test")}


@pytest.fixture
def changed(tmp_path):
    def load_with_overrides(**overrides):
        file = tmp_path / "recipe.json"
        file.write_text(json.dumps({"extends": "fusion_subdaily_dataset", **overrides}))
        return load_recipe(str(file))

    return load_with_overrides


@pytest.mark.parametrize("name", list_builtin_recipes())
def test_builtin_recipes_match_source_schemas(awkward, name):
    recipe = load_recipe(name)
    recipe.open_sources(awkward)
    assert recipe.name == name


@pytest.mark.parametrize("name", list_builtin_recipes())
def test_recipe_round_trips_through_json(tmp_path, name):
    (tmp_path / "saved.json").write_text(json.dumps(load_recipe(name).to_mapping()))
    assert load_recipe(f"{tmp_path}/saved.json") == load_recipe(name)


def test_recipe_inherits_unspecified_options_from_parent(changed):
    parent = load_recipe("fusion_subdaily_dataset")
    expected_panel = replace(parent.panel, bin_width=timedelta(hours=8))
    assert changed(panel={"bin_width": "8h"}) == replace(parent, panel=expected_panel)


def test_loads_yaml_recipe(tmp_path):
    pytest.importorskip("yaml")
    file = tmp_path / "own.yml"
    file.write_text(
        "name: own\ntarget: swp_mpa\ntrain_cutoff: 2009-02-01\npanel: {pivot: false}"
    )
    expected = Recipe("own", DepthOptions(pivot=False), "swp_mpa", datetime(2009, 2, 1))
    assert load_recipe(str(file), loader="depth") == expected


@pytest.mark.parametrize(
    ("cutoff", "instant"),
    [
        ("2009", datetime(2009, 1, 1)),
        ("2010-07", datetime(2010, 7, 1)),
        (date(2010, 7, 2), datetime(2010, 7, 2)),
        ("2010-07-02 12:30", datetime(2010, 7, 2, 12, 30)),
    ],
)
def test_partial_cutoff_resolves_to_period_start(cutoff, instant):
    assert Recipe("r", FusionOptions(), "avg_swp", cutoff).train_cutoff == instant


def test_parses_duration_from_number_and_unit():
    expected_minutes = {"30min": 30, "4h": 240, "1.5H": 90, "-1d": -1440, "120s": 2}
    assert {
        text: parse_duration(text) / timedelta(minutes=1) for text in expected_minutes
    } == expected_minutes


@pytest.mark.parametrize(
    ("changes", "message"),
    [
        ({"loader": "citrus"}, "Unknown loader 'citrus'"),
        ({"scal": []}, r"Unknown parameters \['scal'\]"),
        ({"scale": "vmc_10"}, "scale must be of type tuple"),
        ({"encode": [1]}, "encode must be of type str"),
        ({"encode": ["vmc_10"]}, "at most once"),
        ({"name": "../elsewhere"}, "only letters"),
        ({"train_cutoff": "July"}, "not a year, month, date"),
        ({"train_cutoff": None}, "train_cutoff or a holdout"),
        ({"holdout": {"value": "1"}}, r"lacks the parameters \['column'\]"),
        ({"holdout": {"column": "field_id", "seed": True}}, "seed must be of type int"),
        ({"panel": "daily"}, "panel must be a table"),
        ({"panel": {"strict": "yes"}}, "strict must be of type bool"),
        ({"panel": {"weather": "hourly"}}, "weather must be one of"),
        ({"panel": {"bin_width": "4 weeks"}}, "not a duration"),
        ({"panel": {"bin_width": "0h"}}, "positive"),
        ({"panel": {"scheme": {"mode": ["vmc_10"]}}}, "Unknown function 'mode'"),
        ({"panel": {"scheme": {"mean": ["vmc_20"]}}}, "unknown columns"),
        ({"panel": {"scheme": {"mean": ["vmc_10"]}}}, "no columns.*avg_humidity"),
        ({"panel": {"series": ["orchard_id"]}}, "no columns.*orchard_id"),
        ({"sources": {"trees": {}}}, "file or a text"),
        ({"sources": {"tree": {"text": "SELECT 1"}}}, "can only redefine"),
        ({"lineage": True}, "daily weather"),
        ({"locations": {"databases": "one.db"}}, "databases must be of type tuple"),
        ({"water_content": {}}, "needs the depth loader"),
        ({"pool_with": {"train": "a", "val": "b"}}, r"lacks the parameters \['test'\]"),
        ({"pool_with": {**SPLIT_PATHS, "val": "other/val"}}, "pool_with.val"),
        ({"pool_with": SPLIT_PATHS, "encode": []}, "to be encoded"),
        ({"extends": "nothing"}, "neither a file nor"),
        ({"extends": "recipe.json"}, "extends itself"),
    ],
)
def test_invalid_parameters_raise_descriptive_errors(changed, changes, message):
    with pytest.raises(RecipeError, match=message):
        changed(**changes)


def test_rejects_unknown_or_mismatched_loader():
    with pytest.raises(RecipeError, match="Unknown loader"):
        load_recipe("fusion_daily_dataset", "citrus")
    with pytest.raises(RecipeError, match="not for depth"):
        load_recipe("fusion_daily_dataset", "depth")


def test_writes_no_output_if_any_recipe_fails_validation(spark, awkward, tmp_path):
    valid_recipe = load_recipe("depth_profile_dataset")
    output_dir = str(tmp_path)
    with pytest.raises(RecipeError, match="no columns.*vmc_10"):
        run_recipes(
            awkward,
            [valid_recipe, replace(valid_recipe, name="bad", scale=["vmc_10"])],
            output_dir,
        )
    with pytest.raises(RecipeError, match="same name"):
        run_recipes(awkward, [valid_recipe, valid_recipe], output_dir)
    with pytest.raises(SourceError, match="Missing source tables: field_sensor"):
        run_recipes(Catalog.from_frames(spark), [valid_recipe], output_dir)
    assert list(tmp_path.iterdir()) == []
