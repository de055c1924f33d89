"""End-to-end tests for dataset builds: stored output, reporting and resuming interrupted runs."""

import json
from dataclasses import replace
from datetime import date, datetime
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_replace

from rootzone.columns import SERIES, SPLITS, TIME_INDEX
from rootzone.errors import DataQualityError, SourceError, StorageError
from rootzone.operators.encoding import decode
from rootzone.plans import depth, fusion, pooled
from rootzone.plans.datasets import DatasetBuilder, build_dataset
from rootzone.plans.recipes import Recipe, load_recipe
from rootzone.plans.runner import run_recipes
from rootzone.queries import plain_sql
from rootzone.queries.datasets import builds, state
from rootzone.sources.catalog import Catalog
from rootzone.sources.datasets import Dataset, StoredDataset
from tests import awkward_study
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql

pytestmark = pytest.mark.whole_job

SQL = plain_sql.build_statements()
PEARS = load_recipe("depth_profile_dataset")
POOLED = load_recipe("pooled_dataset")


@pytest.fixture(scope="module")
def stopped_and_resumed(awkward, tmp_path_factory):
    """Resume a run interrupted during pooling; return its datasets and the first pear build ID."""
    output_dir = str(tmp_path_factory.mktemp("datasets"))

    def interrupt(*_):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(pooled, "pool", interrupt)
        run_recipes(awkward, [POOLED, PEARS], output_dir)
    first_build_id = StoredDataset(
        awkward.spark, f"{output_dir}/{PEARS.name}"
    ).build_id()
    return run_recipes(awkward, [POOLED, PEARS], output_dir), first_build_id


@pytest.fixture(scope="module")
def stored(stopped_and_resumed):
    return stopped_and_resumed[0]


def test_resumed_run_reuses_completed_builds_and_builds_the_rest(
    stopped_and_resumed, awkward_dir
):
    datasets, first_build_id = stopped_and_resumed
    assert datasets[PEARS.name].build_id() == first_build_id
    assert_same_rows(
        datasets[POOLED.name].rows(), run_sql(SQL[POOLED.name], awkward_dir)
    )


def test_interrupted_run_is_rebuilt_when_resume_is_disabled(
    awkward, tmp_path, monkeypatch
):
    built_names = []

    def build_and_interrupt(_, recipe, output_dir, **notes):
        with StoredDataset(
            awkward.spark, f"{output_dir}/{recipe.name}"
        ).replacing() as writer:
            writer.notes.update(notes)
        built_names.append(recipe.name)
        raise InterruptedError

    monkeypatch.setattr(DatasetBuilder, "build", build_and_interrupt)
    for resume in (True, False):
        with pytest.raises(InterruptedError):
            run_recipes(awkward, [PEARS], str(tmp_path), resume)
    run_recipes(awkward, [PEARS], str(tmp_path))
    assert built_names == [PEARS.name] * 2


def test_interrupted_run_resumes_only_if_sources_are_unchanged(spark, tmp_path):
    sources = awkward_study.tables()
    output_dir = f"{tmp_path}/out"
    strict = tmp_path / "strict.toml"
    strict.write_text(
        f'name = "strict"\nextends = "{PEARS.name}"\nwater_content.strict = true'
    )

    def run_until_strict_check_fails() -> StoredDataset:
        recipes = dict.fromkeys([PEARS.name, str(strict)], "depth")
        with pytest.raises(DataQualityError):
            builds.run_all_recipes(spark, str(tmp_path), output_dir, recipes)
        return StoredDataset(spark, f"{output_dir}/{PEARS.name}")

    awkward_study.write(sources, tmp_path)
    first_build_id = run_until_strict_check_fails().build_id()
    assert run_until_strict_check_fails().build_id() == first_build_id
    awkward_study.write({"plot_log": sources["plot_log"].slice(0, 10)}, tmp_path)
    rebuilt = run_until_strict_check_fails()
    assert rebuilt.build_id() != first_build_id
    assert_same_rows(rebuilt.rows(), run_sql(SQL[PEARS.name], tmp_path))


def test_fingerprint_tracks_sql_and_csv_changes_and_requires_file_sources(
    awkward, tmp_path
):
    sql_file = tmp_path / "trees.sql"
    csv_file = tmp_path / "drop" / "a.csv"
    csv_file.parent.mkdir()
    sql_file.write_text("SELECT * FROM trees")
    recipe = replace(
        POOLED,
        sources={"trees": {"file": sql_file.as_uri()}},
        locations={"probe_csv": [str(csv_file.parent)]},
    )
    catalog = DatasetBuilder(awkward).catalog(recipe)
    fingerprints = [recipe.fingerprint(catalog), recipe.fingerprint(catalog)]
    for file, text in (
        (sql_file, "SELECT * FROM trees LIMIT 0"),
        (csv_file, "a"),
        (csv_file, "a,b"),
    ):
        file.write_text(text)
        fingerprints.append(recipe.fingerprint(catalog))
    assert fingerprints[0] == fingerprints[1] and len(set(fingerprints)) == 4
    assert recipe.fingerprint(catalog.with_tables(trees=awkward.table("trees"))) is None


def test_column_varying_by_depth_is_pivoted_or_rejected(spark, table):
    schema = "bed int, depth_cm int, day date, avg_moist double, avg_soil_temp double, salt double"
    rows = [(1, depth, date(2009, 5, 1), -10, 9, depth / 10) for depth in (30, 60)]
    options = depth.DepthOptions(
        {"text": "SELECT * FROM plot"}, ["bed", "depth_cm"], "day", fills={}, min_rows=1
    )
    raw_catalog = Catalog.from_frames(spark, plot=table(schema, *rows))
    catalog = Recipe("beds", options, "salt", "2009").open_sources(raw_catalog)
    with pytest.raises(DataQualityError, match="salt varies by depth_cm"):
        depth.build_panel(catalog, options)
    panel = depth.build_panel(catalog, replace(options, extra_measures=["salt"]))
    assert collect_sorted_rows(panel.rows, "salt_30", "salt_60", "salt_90") == [
        (3, 6, None)
    ]


def test_split_files_are_sorted_by_series_and_time(strained, awkward_dir, tmp_path):
    catalog = Catalog.from_parquet(strained, awkward_dir)
    datasets = run_recipes(catalog, [PEARS, POOLED], str(tmp_path))
    for dataset, split in product(datasets.values(), SPLITS):
        files = sorted(
            Path(dataset.location(), "data", f"split={split}").glob("*.parquet")
        )
        keys = pa.concat_tables(
            pq.ParquetFile(f).read([SERIES, TIME_INDEX]) for f in files
        )
        assert len(files) > 1
        assert keys == keys.sort_by([(SERIES, "ascending"), (TIME_INDEX, "ascending")])


def test_pear_rows_are_pooled_without_a_shuffle(stored):
    pears = stored[PEARS.name]
    combined = stored[POOLED.name]
    oranges = combined.rows().where("croptype = 1").drop("croptype").repartition(2)
    appended_df = pooled.pool(
        Dataset(oranges, pears.scaler(), pears.dictionary()), pears
    ).appended
    assert "Exchange" not in appended_df._jdf.queryExecution().executedPlan().toString()
    assert appended_df.count() == pears.rows().count()
    assert (
        sum(combined.counts()[f"{split}_rows"] for split in SPLITS)
        == combined.rows().count()
    )


def test_dropped_series_and_written_rows_are_reported(stored, awkward_dir):
    stages = {"long": "series", "wide": "profiles"}
    expected = {
        f"{row['verdict']}_{stages[row['stage']]}": row["n_series"]
        for row in run_sql(SQL["depth_quality_report"], awkward_dir).to_pylist()
    }
    pears = stored[PEARS.name]
    expected |= {
        f"{split}_rows": n
        for split, n in pears.rows().groupBy("split").count().collect()
    }
    assert all(expected.values())
    assert pears.counts() == expected


def test_rejected_lines_duplicate_keys_and_outliers_are_reported(stored, awkward_dir):
    dataset = stored[POOLED.name]
    audit = run_sql(SQL["csv_delivery_audit"], awkward_dir)
    assert dataset.finding("rejected_lines").count() == sum(
        audit["n_rejected"].to_pylist()
    )
    duplicates_df = dataset.finding("repeated_keys")
    violations = run_sql(SQL["irrigation_key_violations"], awkward_dir)
    assert_same_rows(duplicates_df, violations.select(duplicates_df.columns))
    assert dataset.counts()["repeated_keys"] == violations.num_rows > 0
    assert dataset.counts()["outlier_labels"] > 0


def test_pooled_dictionary_decodes_both_crops(stored):
    dataset = stored[POOLED.name]
    for crop, expected_name in (
        (pooled.PEAR, "2_1_2009"),
        (pooled.ORANGE, "3_2_0_2010"),
    ):
        is_crop = col(pooled.CROP) == crop
        df = decode(
            dataset.rows().where(is_crop), dataset.dictionary().where(is_crop), [SERIES]
        )
        names = {name for (name,) in collect_sorted_rows(df, SERIES)}
        assert expected_name in names and None not in names
    (scaler_file,) = Path(dataset.location(), "scaler").glob("*.json")
    assert (
        len([json.loads(line) for line in scaler_file.read_text().splitlines()]) == 17
    )


def test_pooling_requires_all_three_stored_splits(awkward, stored, tmp_path):
    with pytest.raises(StorageError, match="missing"):
        run_recipes(awkward, [POOLED], str(tmp_path))
    incomplete_dir = tmp_path / PEARS.name
    (incomplete_dir / stored[PEARS.name].build_id() / "data" / "split=train").mkdir(
        parents=True
    )
    manifest = Path(stored[PEARS.name].path, "_manifest.json")
    (incomplete_dir / manifest.name).write_text(manifest.read_text())
    with pytest.raises(StorageError, match="val split"):
        build_dataset(awkward, POOLED, str(tmp_path))


def test_strict_mode_fails_on_duplicate_keys_and_missing_curves(awkward):
    with pytest.raises(DataQualityError, match="repeated tree-time keys"):
        fusion.build_panel(awkward, fusion.FusionOptions(strict=True))
    with pytest.raises(DataQualityError, match="without usable soil parameters"):
        DatasetBuilder(awkward).panel(replace(PEARS, water_content={"strict": True}))


def test_empty_sources_yield_empty_datasets_and_completed_run_is_not_resumed(
    awkward, tmp_path
):
    empty = awkward.with_tables(
        **{name: awkward.table(name).limit(0) for name in awkward.names}
    )
    datasets = run_recipes(empty, [PEARS, POOLED], str(tmp_path))
    assert datasets[POOLED.name].rows().isEmpty()
    assert set(
        collect_sorted_rows(datasets[POOLED.name].scaler(), "min_value", "had_nulls")
    ) == {(None, False)}
    assert not run_recipes(awkward, [PEARS], str(tmp_path))[PEARS.name].rows().isEmpty()


def test_rebuild_with_late_files_fully_replaces_first_build(
    spark, awkward_dir, tmp_path
):
    summary = builds.dataset_rebuild_after_late_files(
        spark, awkward_dir, str(tmp_path / "out")
    )
    early_files = run_sql(
        "SELECT * FROM csv_files WHERE delivered_at < '2010-07-01'", awkward_dir
    )
    awkward_study.write(
        {**awkward_study.tables(), "csv_files": early_files}, tmp_path / "early"
    )
    for build, data_dir in (("first", tmp_path / "early"), ("second", awkward_dir)):
        expected_sql = f"""
            SELECT '{build}' AS build, split, count(*) AS n_rows,
                   count(DISTINCT composite_group_id) AS n_series, count(avg_swp) AS n_labels,
                   min(date) AS first_date, max(date) AS last_date
            FROM ({SQL["fusion_daily_dataset"]}) GROUP BY split
        """
        assert_same_rows(
            summary.where(col("build") == build), run_sql(expected_sql, data_dir)
        )
    dataset = StoredDataset(spark, f"{tmp_path}/out/fusion_daily_dataset")
    assert dataset.obsolete_folders() == []
    restored_df = state.restore_original_units(spark, "", dataset.path)
    assert_same_rows(restored_df, run_sql(SQL["restore_original_units"], awkward_dir))


@pytest.mark.parametrize(
    ("name", "coded_panel", "held_out"),
    [
        ("depth_holdout_dataset", "coded_wide_rows", 2),
        ("fusion_holdout_dataset", "encoded_panel", "1"),
    ],
)
def test_holdout_site_is_split_into_val_and_test_and_excluded_from_scaler_fit(
    spark, awkward_dir, name, coded_panel, held_out
):
    recipe = load_recipe(name)
    keys = [SERIES, TIME_INDEX]
    pdf = (
        builds.build([name], spark, awkward_dir)
        .rows()
        .toPandas()
        .set_index(keys)
        .sort_index()
    )
    panel = (
        run_sql(SQL[coded_panel], awkward_dir).to_pandas().set_index(keys).sort_index()
    )
    is_train = panel[recipe.holdout.column] != held_out
    assert (pdf.split == "train").equals(is_train)

    splits = pdf.split[~is_train].groupby(SERIES).agg(set).tolist()
    assert len(splits) > 1
    assert (splits.count({"val"}), splits.count({"test"})) == (
        len(splits) // 2,
        -(-len(splits) // 2),
    )

    unscaled = panel[list(recipe.scale)]
    train_min = unscaled[is_train].min()
    train_max = unscaled[is_train].max()
    expected = (
        2 * (unscaled - train_min) / (train_max - train_min).replace(0, np.nan) - 1
    )
    np.testing.assert_allclose(pdf[list(recipe.scale)], expected, atol=1e-9)


def test_fusion_recipe_can_override_sql_series_bins_scheme_and_fills(
    spark, awkward_dir
):
    df = builds.custom_recipe_dataset(spark, awkward_dir)
    assert df.where("split = 'train'").agg(F.max("datetime")).first() == (
        datetime(2010, 6, 28),
    )
    expected_sql = f"""
        SELECT tree_id, time_bucket(INTERVAL 6 HOUR, slot) AS datetime,
               coalesce(plot_id, 'unregistered') AS plot_id, min(avg_humidity) AS avg_humidity
        FROM ({SQL["readings_with_weather"]})
        WHERE datetime BETWEEN '2010-06-24 12:00' AND '2010-07-17 12:00'
        GROUP BY ALL HAVING count(avg_temp) > 0 AND count(avg_humidity) > 0
    """
    bins_df = df.select("tree_id", "datetime", "plot_id", "avg_humidity").distinct()
    assert_same_rows(bins_df, run_sql(expected_sql, awkward_dir))
    assert "vmc_70" not in df.columns
    series = set(collect_sorted_rows(df, SERIES, "tree_id", "treatment"))
    assert sorted(code for code, *_ in series) == list(range(len(series)))


def test_depth_recipe_supports_custom_sql_and_curves(spark, table, tmp_path):
    (tmp_path / "long.sql").write_text("""
        SELECT 'home' AS orchard_name, bed, 20 AS depth_cm, kpa AS avg_moist, 9d AS avg_soil_temp,
               '2009-05-0' || day AS taken, day * 1d AS stress
        FROM beds;
    """)
    (tmp_path / "beds.toml").write_text("""
        name = "beds"
        loader = "depth"
        target = "stress"
        train_cutoff = "2009-05-02"
        scale = ["stress"]
        water_content.curves.home = { alpha = 0.005, n = 1.7, theta_s = 0.42, theta_r = 0.11 }

        [panel]
        sql.file = "long.sql"
        series = ["bed", "depth_cm"]
        time = "taken"
        depths = [20, 40]
        temperature_depths = []
        min_rows = 3
        fills = {}
        depth_fills = {}
    """)
    days = {"sound": (1, 2, 3), "doubled": (1, 1, 3)}
    beds = [(bed, day, -33.0 * (day % 2)) for bed in days for day in days[bed]]
    catalog = Catalog.from_frames(
        spark, beds=table("bed string, day int, kpa double", *beds)
    )
    dataset = build_dataset(
        catalog, load_recipe(f"{tmp_path}/beds.toml"), f"{tmp_path}/out"
    )
    dry_vwc = pytest.approx(0.296801, abs=1e-6)
    columns = [SERIES, TIME_INDEX, "split", "avg_moist_20", "avg_moist_40", "stress"]
    assert collect_sorted_rows(dataset.rows(), *columns) == [
        ("sound", 0, "train", dry_vwc, None, -1),
        ("sound", 1, "train", pytest.approx(0.42), None, 1),
        ("sound", 2, "test", dry_vwc, None, None),
        ("sound", 2, "val", dry_vwc, None, 3),
    ]
    assert dataset.dictionary().isEmpty()


def test_coarser_series_key_treats_plots_as_duplicates(awkward):
    options = depth.DepthOptions(
        series=["orchard_id", "depth_cm", "measurement_year"], pivot=False
    )
    valid_df = depth.build_panel(awkward, options).rows.where(col("depth_cm") == 60)
    assert set(collect_sorted_rows(valid_df, "orchard_id")) == {(10,), (12,)}


def test_labels_join_to_bins_when_width_does_not_divide_the_day(awkward):
    options = replace(load_recipe("fusion_subdaily_dataset").panel, bin_width="5h")
    labelled_df = fusion.build_panel(awkward, options).rows.dropna(subset="avg_swp")
    assert {hour for (hour,) in collect_sorted_rows(labelled_df, "hour")} == {
        8,
        9,
        10,
        11,
        12,
    }


def test_trimming_by_date_keeps_afternoon_rows_on_last_label_date(awkward):
    options = replace(load_recipe("fusion_subdaily_dataset").panel, by_date=True)
    df = fusion.build_panel(awkward, options).rows
    bounds = df.agg(F.min("datetime"), F.max("date"), F.max("datetime")).first()
    assert bounds[:2] == (datetime(2010, 6, 22), date(2010, 7, 17))
    assert bounds[2] >= datetime(2010, 7, 17, 20)


@pytest.mark.parametrize(
    ("weather", "source"), [("daily", "temp"), ("halfhourly", "avg_temp")]
)
def test_extra_measures_are_processed_like_standard_measures(awkward, weather, source):
    table = f"{weather}_meteo"
    renamed_content = regexp_replace("content", "vmc_70", "vmc_90")
    catalog = awkward.with_tables(
        **{table: awkward.table(table).withColumn("pressure", col(source))},
        csv_files=awkward.table("csv_files").withColumn("content", renamed_content),
    )
    options = fusion.FusionOptions(
        weather, extra_probes=["vmc_90"], extra_weather=["pressure"]
    )
    with pytest.raises(SourceError, match="pressure"):
        options.columns(awkward)
    pdf = fusion.build_panel(catalog, options).rows.toPandas()
    assert pdf.pressure.equals(pdf[source])
    assert set(pdf.dropna(subset="vmc_90").tree_id) == {"4_1_2", "5_1_2"}


def test_scheme_supports_median_and_custom_aggregations(awkward, awkward_dir):
    scheme = {
        "median": ["avg_temp", "avg_humidity"],
        lambda v: F.max(v) - F.min(v): ["vmc_10"],
    }
    df = fusion.build_panel(
        awkward, fusion.FusionOptions("halfhourly", scheme=scheme)
    ).rows
    expected_sql = f"""
        SELECT tree_id, time_bucket(INTERVAL 4 HOUR, slot) AS datetime,
               median(avg_temp) AS avg_temp, max(vmc_10) - min(vmc_10) AS vmc_10
        FROM ({SQL["readings_with_weather"]})
        WHERE datetime BETWEEN '2010-06-22 12:00' AND '2010-07-17 12:00'
        GROUP BY ALL HAVING count(avg_temp) > 0 AND count(avg_humidity) > 0
    """
    bins_df = df.select("tree_id", "datetime", "avg_temp", "vmc_10").distinct()
    assert_same_rows(bins_df, run_sql(expected_sql, awkward_dir))
