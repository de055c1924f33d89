"""Tests for undeclared columns in the tree, weather, irrigation and label sources."""

import sqlite3
from contextlib import closing
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from rootzone.errors import RecipeError, SourceError
from rootzone.plans import extras, fusion
from rootzone.plans.datasets import build_dataset
from rootzone.plans.fusion import FusionOptions
from rootzone.plans.recipes import load_recipe
from rootzone.sources.catalog import Catalog
from rootzone.sources.schemas import DAILY_WEATHER_COLUMNS, HALFHOURLY_WEATHER_COLUMNS
from rootzone.sources.sqlite import SqliteDatabase
from rootzone.workspace import materialize
from tests.compare import assert_same_rows, collect_sorted_rows

pytestmark = pytest.mark.whole_job

ALL_SOURCES = ("trees", "weather", "irrigation", "labels")
SUBDAILY_OPTIONS = {
    "weather": "halfhourly",
    "required_weather": (),
    "undeclared_in": ALL_SOURCES,
}
LONG_TAG = 2**53 + 1

# All variety, valve, sky and crew values are synthetic test data.
FILES = {
    "probes/a.csv": [
        "tree_id,datetime,treatment,vmc_10,remark",
        "1_1_1,2010-06-01 12:00,3,10,ants",
        "1_1_1,2010-06-01 12:05,3,20",
        "1_1_1,2010-06-01 12:30,3,30",
        "1_1_1,2010-06-02 12:00,3,40",
        "9_9_1,2010-06-02 12:00,3,50",
    ],
    "irrigation/a.csv": [
        "date,plot_id,field_id,treatment,irr_mm,valve,bar",
        "2010-06-01,1,1,3,4,7,1.5",
        "never,1,1,3,4,7,rejected",
    ],
    "irrigation/b.csv": [
        "valve,remark,irr_mm,date,plot_id,field_id,treatment",
        'west,"leak, fixed",2,2010-06-02,1,1,3',
        "east,NA,2,2010-06-02,1,1,3",
    ],
}
NEWER_FILES = {
    "trees": {
        "tree_id": ["1_1_1"],
        "plot_id": ["1"],
        "variety": ["navel"],
        "slot": [LONG_TAG],
    },
    "daily_meteo": {
        "date": ["2010-06-01"] * 3,
        "field_id": ["1"] * 3,
        **dict.fromkeys(DAILY_WEATHER_COLUMNS, [1.0] * 3),
        "sky": ["clear", "hazy", None],
        "uv.index": [4.0, 7.0, float("nan")],
    },
    "halfhourly_meteo": {
        "id": [1, 2],
        "date": ["2010-06-01"] * 2,
        "datetime": ["2010-06-01 12:00", "2010-06-01 12:30"],
        "field_id": ["1"] * 2,
        **dict.fromkeys(HALFHOURLY_WEATHER_COLUMNS, [1.0] * 2),
        "sky": ["hazy", "clear"],
        "uv.index": [4.0, 7.0],
    },
    "tree_swp": {
        "date": ["2010-06-02"] * 2,
        "tree_id": ["1_1_1"] * 2,
        "avg_swp": [-1.0] * 2,
        "treatment": ["3"] * 2,
        "crew": ["A", "B"],
        "leaves": [2, 5],
    },
}


@pytest.fixture(scope="module")
def data_dir(study):
    delivered = datetime(2010, 7, 1)
    folder = study(
        csv_files=[(name, delivered, "\n".join(rows)) for name, rows in FILES.items()]
    )
    for table, columns in NEWER_FILES.items():
        pq.write_table(
            pa.table(columns), Path(folder, f"{table}.parquet", "newer.parquet")
        )
    return folder


def panel_rows(catalog: Catalog, options: FusionOptions):
    """Return the panel rows, asserting that undeclared columns leave the others unchanged."""
    panel_df = materialize(fusion.build_panel(catalog, options).rows)
    baseline_df = fusion.build_panel(catalog, replace(options, undeclared_in=())).rows
    assert_same_rows(panel_df.select(baseline_df.columns), baseline_df)
    return panel_df


def test_daily_panel_includes_undeclared_columns_from_all_sources(strained, data_dir):
    options = FusionOptions(undeclared_in=ALL_SOURCES)
    df = panel_rows(Catalog.from_parquet(strained, data_dir), options)
    assert collect_sorted_rows(
        df, "tree_id", "time_idx", "variety", "slot", "sky", "uv_index"
    ) == [
        ("1_1_1", 0, "navel", LONG_TAG, "hazy", 5.5),
        ("1_1_1", 1, "navel", LONG_TAG, None, None),
        ("1_1_1", 2, "navel", LONG_TAG, None, None),
        ("9_9_1", 0, None, None, None, None),
    ]
    assert collect_sorted_rows(
        df, "tree_id", "time_idx", "valve", "bar", "remark", "crew", "leaves"
    ) == [
        ("1_1_1", 0, "7", 1.5, None, None, None),
        ("1_1_1", 1, "east", None, None, "B", 3.5),
        ("1_1_1", 2, "west", None, "leak, fixed", "B", 3.5),
        ("9_9_1", 0, None, None, None, None, None),
    ]


def test_unaggregated_readings_join_attributes_by_time_slot(strained, data_dir):
    catalog = Catalog.from_parquet(strained, data_dir)
    df = fusion.build_panel(catalog, FusionOptions(**SUBDAILY_OPTIONS)).rows
    assert collect_sorted_rows(
        df.filter("plot_id = '1'"), "time_idx", "slot", "sky", "valve", "crew"
    ) == [
        (0, LONG_TAG, "hazy", "7", None),
        (1, LONG_TAG, "hazy", "7", None),
        (2, LONG_TAG, "clear", "7", None),
        (3, LONG_TAG, None, "east", "B"),
        (4, LONG_TAG, None, "west", "B"),
    ]


@pytest.mark.parametrize(
    ("of_text", "of_number", "expected"),
    [("last", "mean", ("ants", "clear", 5.0)), ("nunique", "median", (1, 2, 4.0))],
)
def test_scheme_aggregates_one_weather_value_per_reading(
    spark, data_dir, of_text, of_number, expected
):
    scheme = {"first": ["variety"], of_text: ["remark", "sky"], of_number: ["uv_index"]}
    options = FusionOptions(**SUBDAILY_OPTIONS, undeclared=True, scheme=scheme)
    df = fusion.build_panel(Catalog.from_parquet(spark, data_dir), options).rows
    actual = collect_sorted_rows(
        df.filter("irr_mm = 4"), "remark", "sky", "uv_index", "variety", "remark_"
    )
    assert actual == [(*expected, "navel", None)]


def test_recipe_can_group_fill_encode_and_scale_undeclared_columns(
    spark, data_dir, tmp_path
):
    with closing(sqlite3.connect(tmp_path / "register.db")) as registry:
        registry.executescript(
            "CREATE TABLE tree (tree_id TEXT, plot_id INTEGER, rootstock TEXT, age INTEGER);"
            "INSERT INTO tree VALUES ('1_1_1', 1, 'sour', 12.5), ('9_9_1', 9, 'sour', NULL);"
        )
    (tmp_path / "recipe.toml").write_text("""
        name = "by_rootstock"
        extends = "fusion_daily_dataset"
        encode = ["valve"]
        scale = ["age"]
        sources.trees.text = "SELECT * FROM tree"

        [panel]
        undeclared_in = ["irrigation", "trees"]
        series = ["rootstock"]
        fills = { age = 0.0 }
        """)
    registry = Catalog.from_database(
        spark, SqliteDatabase(str(tmp_path / "register.db"))
    )
    catalog = Catalog.from_parquet(spark, data_dir)
    recipe = load_recipe(f"{tmp_path}/recipe.toml")
    df = build_dataset(catalog | registry, recipe, f"{tmp_path}/datasets").rows()
    assert collect_sorted_rows(df, "time_idx", "tree_id", "age", "valve") == [
        (0, "1_1_1", 1, 0),
        (1, "9_9_1", -1, 3),
        (2, "1_1_1", 1, 1),
        (3, "1_1_1", 1, 2),
    ]


@pytest.mark.parametrize("recipe", ["fusion_daily_dataset", "fusion_subdaily_dataset"])
def test_undeclared_column_copy_matches_original_on_sample_data(
    spark, sample_dir, recipe
):
    options = load_recipe(recipe).panel
    catalog = Catalog.from_parquet(spark, sample_dir)
    temp_col = "temp" if options.is_daily else "avg_temp"
    source_cols = {
        "trees": "plot_id",
        f"{options.weather}_meteo": temp_col,
        "tree_swp": "avg_swp",
    }
    extended_tables = {
        table: catalog.as_stored(table).withColumn(f"twin_{name}", col(name))
        for table, name in source_cols.items()
    }
    means = (
        {"mean": [*options.scheme["mean"], "twin_avg_temp"]} if options.scheme else {}
    )
    options = replace(
        options,
        undeclared_in=ALL_SOURCES,
        scheme={**options.scheme, **means},
        label_floor=-1e9,
    )
    df = materialize(
        fusion.build_panel(catalog.with_tables(**extended_tables), options).rows
    )
    keys = ["tree_id", options.row_time]
    names = list(source_cols.values())
    copied_cols = [col(f"twin_{name}").alias(name) for name in names]
    assert df.dropna(subset=names).count() > 100
    assert_same_rows(df.select(*keys, *copied_cols), df.select(*keys, *names))


def test_column_names_do_not_collide_and_bins_keep_only_listed_weather(spark, data_dir):
    options = FusionOptions(
        **SUBDAILY_OPTIONS, undeclared=True, scheme={"last": ["remark", "sky"]}
    )
    columns = options.columns(Catalog.from_parquet(spark, data_dir))
    extra_columns = "remark slot variety sky bar remark_ valve crew leaves"
    assert columns[columns.index("year") + 1 :] == extra_columns.split()


def test_rejects_invalid_options_and_too_many_extra_columns(
    spark, data_dir, monkeypatch
):
    catalog = Catalog.from_parquet(spark, data_dir)
    with pytest.raises(RecipeError, match="undeclared_in must be one of"):
        FusionOptions(undeclared_in=["probes"])
    with pytest.raises(RecipeError, match="sky has no mean"):
        fusion.build_panel(
            catalog, FusionOptions(**SUBDAILY_OPTIONS, scheme={"mean": ["sky"]})
        )
    with pytest.raises(RecipeError, match="unknown columns .'bar'"):
        FusionOptions(**SUBDAILY_OPTIONS, scheme={"sum": ["bar"]}).columns(catalog)
    with pytest.raises(RecipeError, match="no columns .'sky'"):
        FusionOptions(undeclared_in=["trees"], fills={"sky": "clear"}).columns(catalog)
    monkeypatch.setattr(extras, "MOST_EXTRA_COLUMNS", 2)
    with pytest.raises(SourceError, match="Over 2 extra columns in the irrigation"):
        FusionOptions(undeclared_in=ALL_SOURCES).columns(catalog)
