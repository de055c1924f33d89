"""Tests for extra (undeclared) columns in the probe feeds."""

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from rootzone.errors import RecipeError, SourceError
from rootzone.operators.aggregation import aggregate, measures_by_type
from rootzone.plans import extras, fusion, oranges
from rootzone.plans.datasets import build_dataset
from rootzone.plans.fusion import FusionOptions
from rootzone.plans.recipes import load_recipe
from rootzone.queries import plain_sql
from rootzone.queries.oranges.tables import tree_daily_extra_columns, tree_daily_table
from rootzone.sources.catalog import Catalog
from rootzone.sources.outputs import OutputFolder
from rootzone.sources.schemas import HALFHOURLY_WEATHER_COLUMNS, SCHEMAS
from rootzone.workspace import literal_table, materialize
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql

pytestmark = pytest.mark.whole_job

FIRST, SECOND = date(2010, 6, 1), date(2010, 6, 2)
SUBDAILY_OPTIONS = {"weather": "halfhourly", "undeclared": True, "required_weather": ()}

# The remarks and voltages are synthetic test data.
FILES = {
    "probes/a.csv": [
        ",tree_id,datetime,treatment,vmc_10,remark,volts,Temp,remark",
        "0,1_1_1,2010-06-01 08:00,3,10,dry, 3.5 ,7,ignored",
        '1,1_1_1,2010-06-01 09:00,3,20,"leak, fixed",NA,8',
        "2,1_1_1,2010-06-01 09:00,3,30,ants,4.5",
        "3,1_1_1,2010-06-01 10:00,3,40,NaN,",
        "4,1_1_1,never,3,50,rejected,flat",
    ],
    "probes/b.csv": [
        "tree_id,datetime,treatment,Temp,v1.2,unused",
        "1_1_1,2010-06-02,3,warm,1",
        "2_1_1,2010-06-02,3",
    ],
    "probes/empty.csv": [],
}


@pytest.fixture(scope="module")
def data_dir(study):
    study_dir = study(
        csv_files=[
            (name, datetime(2010, 7, 1), "\n".join(lines))
            for name, lines in FILES.items()
        ],
        trees=[("1_1_1", "1")],
        tree_swp=[("2010-06-02", "1_1_1", -1.0, "3")],
    )
    columns = {
        "id": [1, 2],
        "tree_id": ["1_1_1"] * 2,
        "datetime": ["2010-06-01", "2010-06-01 23:00"],
    }
    columns |= dict.fromkeys(["vmc_10", "vmc_30", "vmc_50", "vmc_70"], [25.0, -1.0])
    extended_table = pa.table(
        columns | {"volts": [7.0, 99.0], "logger": ["L7", "bad reading"]}
    )
    pq.write_table(
        extended_table, Path(study_dir, "vol_water_content.parquet", "newer.parquet")
    )
    return study_dir


def test_daily_table_includes_extra_columns_from_both_feeds(spark, data_dir, tmp_path):
    result_df = tree_daily_extra_columns(spark, data_dir, str(tmp_path))
    assert set(collect_sorted_rows(result_df, "tree_id", "plot_id")) == {("1_1_1", "1")}
    assert collect_sorted_rows(result_df.drop("tree_id", "plot_id")) == [
        (FIRST, "Temp", 2, None, "8"),
        (FIRST, "Unnamed: 0", 4, 1.5, None),
        (FIRST, "logger", 1, None, "L7"),
        (FIRST, "remark", 3, None, "leak, fixed"),
        (FIRST, "volts", 3, 5.0, None),
        (SECOND, "Temp", 1, None, "warm"),
        (SECOND, "v1.2", 1, 1.0, None),
    ]
    output = OutputFolder(spark, f"{tmp_path}/tree_days")
    base_df = tree_daily_table(spark, data_dir)
    wide_df = output.read("table")
    assert_same_rows(wide_df.select(base_df.columns), base_df)
    assert dict(wide_df.dtypes[len(base_df.columns) :]) == {
        **dict.fromkeys(["Temp_", "logger", "remark"], "string"),
        **dict.fromkeys(["Unnamed: 0", "unused", "v1_2", "volts"], "double"),
    }
    assert collect_sorted_rows(wide_df, "Temp_", "volts") == [
        (None, None),
        ("8", 5.0),
        ("warm", None),
    ]
    assert collect_sorted_rows(output.read("rejected_lines"), "line_no", "reason") == [
        (6, "bad_datetime")
    ]


def test_daily_dataset_keeps_fills_encodes_and_scales_extra_columns(
    spark, data_dir, tmp_path
):
    recipe = replace(
        load_recipe("fusion_daily_dataset"),
        panel=FusionOptions(undeclared=True, fills={"volts": 0.0}),
        encode=["logger"],
        scale=["volts"],
    )
    dataset = build_dataset(
        Catalog.from_parquet(spark, data_dir), recipe, str(tmp_path)
    )
    assert collect_sorted_rows(
        dataset.rows(), "tree_id", "date", "remark", "logger", "volts"
    ) == [
        ("1_1_1", FIRST, "leak, fixed", 0, 1),
        ("1_1_1", SECOND, None, 1, -1),
        ("2_1_1", SECOND, None, 1, -1),
    ]


def with_noon_reading(spark, data_dir, **fields: str) -> Catalog:
    """Return the study catalog with a reading and weather row added at the label's time (noon)."""
    catalog = Catalog.from_parquet(spark, data_dir)
    fields = {
        "tree_id": "1_1_1",
        "datetime": "2010-06-02 12:00",
        "treatment": "3",
        **fields,
    }
    content = f"{','.join(fields)}\n{','.join(fields.values())}"
    noon_file_df = literal_table(
        spark, [("probes/c.csv", None, content)], SCHEMAS["csv_files"]
    )
    weather_row = (
        1,
        None,
        fields["datetime"],
        "1",
        *[2.0] * len(HALFHOURLY_WEATHER_COLUMNS),
    )
    return catalog.with_tables(
        csv_files=catalog.table("csv_files").union(noon_file_df),
        halfhourly_meteo=literal_table(
            spark, [weather_row], SCHEMAS["halfhourly_meteo"]
        ),
    )


def test_unaggregated_readings_keep_all_extra_columns(either_session, data_dir):
    catalog = with_noon_reading(either_session, data_dir)
    options = FusionOptions(**SUBDAILY_OPTIONS)
    df = fusion.build_panel(catalog, options).rows
    base_df = fusion.build_panel(catalog, replace(options, undeclared=False)).rows
    assert_same_rows(df.select(base_df.columns), base_df)
    assert collect_sorted_rows(
        df, "tree_id", "time_idx", "logger", "remark", "volts", "Temp", "v1_2"
    ) == [
        ("1_1_1", 0, "L7", None, 7.0, None, None),
        ("1_1_1", 1, None, "dry", 3.5, "7", None),
        ("1_1_1", 2, None, "leak, fixed", None, "8", None),
        ("1_1_1", 3, None, "ants", 4.5, None, None),
        ("1_1_1", 4, None, None, None, None, None),
        ("1_1_1", 5, None, None, None, "warm", 1.0),
        ("1_1_1", 6, None, None, None, None, None),
        ("2_1_1", 0, None, None, None, None, None),
    ]


@pytest.mark.parametrize(
    ("of_text", "of_number", "expected"),
    [("last", "mean", ("leak, fixed", 4.0, 1.5)), ("nunique", "max", (3, 4.5, 3.0))],
)
def test_scheme_aggregates_listed_extra_columns(
    strained, data_dir, of_text, of_number, expected
):
    options = FusionOptions(
        **SUBDAILY_OPTIONS,
        scheme={of_text: ["remark"], of_number: ["volts", "Unnamed: 0"]},
    )
    df = fusion.build_panel(with_noon_reading(strained, data_dir), options).rows
    assert df.columns[-4:] == ["year", "Unnamed: 0", "remark", "volts"]
    assert collect_sorted_rows(
        df.filter("hour = 8"), "remark", "volts", "Unnamed: 0"
    ) == [expected]


@pytest.mark.parametrize("in_bins", [False, True])
def test_handles_name_collisions_between_extra_and_pipeline_columns(
    spark, data_dir, in_bins
):
    fields = {
        "wind_speed": "gale",
        "slot": "4",
        "feed": "drip",
        "delivered_at": "dawn",
        "id": "x",
    }
    columns = ["wind_speed", "wind_speed_", "slot", "feed_", "delivered_at", "id"]
    options = FusionOptions(
        **SUBDAILY_OPTIONS, scheme={"last": columns} if in_bins else {}
    )
    df = fusion.build_panel(with_noon_reading(spark, data_dir, **fields), options).rows
    assert collect_sorted_rows(df.filter("hour = 12"), *columns) == [
        (2.0, "gale", 4.0, "drip", "dawn", "x")
    ]


def test_binned_dataset_fills_encodes_and_scales_extra_columns(
    spark, data_dir, tmp_path
):
    scheme = {"first": ["logger"], "min": ["volts"]}
    recipe = replace(
        load_recipe("fusion_subdaily_dataset"),
        panel=FusionOptions(**SUBDAILY_OPTIONS, scheme=scheme, fills={"volts": 0.0}),
        encode=["logger"],
        scale=["volts"],
    )
    df = build_dataset(with_noon_reading(spark, data_dir), recipe, str(tmp_path)).rows()
    assert collect_sorted_rows(
        df.filter("tree_id = '1_1_1'"), "time_idx", "hour", "logger", "volts"
    ) == [
        (0, 0, 0, 1),
        (1, 8, 1, 0),
        (2, 0, 1, -1),
        (3, 12, 1, -1),
    ]


def test_daily_aggregates_match_plain_sql_on_sample_data(spark, sample_dir):
    catalog = Catalog.from_parquet(spark, sample_dir)
    name_map = extras.resolve_extra_column_names(catalog, [])
    lines = oranges.probe_lines(catalog, undeclared=True)
    readings = extras.load_readings_with_extras(
        catalog, lines, oranges.STUDY_TREATMENTS, name_map
    )
    measures = measures_by_type(readings, list(name_map.values()))
    daily_df = materialize(
        aggregate(readings, ["tree_id", "date"], measures, "read_at")
    )
    sql_result = run_sql(
        plain_sql.build_statements()["tree_daily_extra_columns"], sample_dir
    )
    assert {measure.function for measure in measures} == {
        "mean",
        "last",
    } and sql_result.num_rows
    for source_name, measure in zip(name_map, measures, strict=True):
        value_col = "mean_value" if measure.function == "mean" else "last_text"
        actual = daily_df.select(
            "tree_id", "date", col(measure.name).alias(value_col)
        ).dropna()
        expected = sql_result.filter(pc.field("column_name") == source_name)
        assert_same_rows(actual, expected.select(actual.columns))


def test_rejects_numeric_aggregation_of_text_and_reports_example_value(spark, data_dir):
    options = FusionOptions(**SUBDAILY_OPTIONS, scheme={"mean": ["volts", "Temp"]})
    with pytest.raises(
        RecipeError, match="Temp has no mean, as it holds text such as 'warm'"
    ):
        fusion.build_panel(Catalog.from_parquet(spark, data_dir), options)


def test_rejects_unknown_or_too_many_extra_columns(spark, data_dir, monkeypatch):
    catalog = Catalog.from_parquet(spark, data_dir)
    with pytest.raises(RecipeError, match="no columns .'amps'"):
        FusionOptions(undeclared=True, fills={"amps": 0.0}).columns(catalog)
    with pytest.raises(RecipeError, match="unknown columns .'amps'"):
        FusionOptions(**SUBDAILY_OPTIONS, scheme={"mean": ["amps", "volts"]}).columns(
            catalog
        )
    with pytest.raises(RecipeError, match="no extra_probes"):
        FusionOptions(undeclared=True, extra_probes=["volts"])
    monkeypatch.setattr(extras, "MOST_EXTRA_COLUMNS", 6)
    with pytest.raises(SourceError, match="over 6 extra columns"):
        extras.resolve_extra_column_names(catalog, [])
