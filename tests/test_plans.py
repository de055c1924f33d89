"""Tests for the physical plan properties that determine how jobs scale."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import avg, col, count, desc, lit, year
from pyspark.sql.streaming import StreamingQuery

from rootzone import files
from rootzone.operators import skew
from rootzone.operators.encoding import fit_dictionary
from rootzone.operators.grids import BinGrid
from rootzone.operators.history import with_trailing_aggregates
from rootzone.operators.skew import GROUP_ROWS
from rootzone.plans import depth, fusion, oranges
from rootzone.plans.datasets import DatasetBuilder, prepare_dataset
from rootzone.plans.incremental import ReadingTable
from rootzone.plans.panel import Panel
from rootzone.plans.recipes import load_recipe
from rootzone.queries.index import all_queries
from rootzone.sources.catalog import Catalog
from rootzone.sources.deliveries import PROBE_FILES
from rootzone.sources.schemas import PROBE_COLUMNS
from rootzone.workspace import materialize
from tests.compare import assert_same_rows, collect_sorted_rows

QUERIES = all_queries()


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_formatted_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@pytest.mark.parametrize(
    "name",
    [
        "csv_delivery_audit",
        "depth_step_gaps",
        "depth_orphan_audit",
        "dry_spells",
        "label_attrition",
        "probe_dense_grid",
        "replicate_disagreement",
        "soil_water_deficit",
        "tree_daily_table",
    ],
)
def test_plans_avoid_python_udfs_cross_joins_single_partitions_and_broadcasts(
    strained, awkward_dir, name
):
    plan = get_executed_plan(QUERIES[name](strained, awkward_dir))
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition|Broadcast", plan)


def test_rules_pivot_and_blackout_share_one_partitioning(spark, sample_dir):
    plan = get_executed_plan(
        depth.build_wide_table(
            Catalog.from_parquet(spark, sample_dir), depth.DepthOptions()
        )
    )
    last_stage, first_shuffle = plan.split("Exchange hashpartitioning", 1)
    assert re.match(r"\(plot_id#\d+L, \d+\)", first_shuffle)
    assert last_stage.count("Window [") == 2


def test_converted_panel_is_rematerialized_only_to_avoid_downstream_shuffle(
    spark, strained, awkward_dir
):
    converted_dfs = []
    for session, reads_original in ((spark, True), (strained, False)):
        catalog = Catalog.from_parquet(session, awkward_dir)
        plots = catalog.table("plot").select(
            "plot_id", "orchard_id", lit(-30.0).alias("kpa")
        )
        panel = Panel(materialize(plots), ("plot_id",))
        df = depth.convert_panel_to_water_content(
            panel, catalog, ["kpa"], depth.WaterContentOptions()
        ).rows
        assert (set(panel.rows.inputFiles()) <= set(df.inputFiles())) == reads_original
        assert "partitioning" not in get_executed_plan(df)
        converted_dfs.append(df)
    assert_same_rows(*converted_dfs)


def test_readings_join_preaggregated_weather_then_hash_aggregate_into_bins(
    strained, awkward_dir
):
    plan = get_executed_plan(QUERIES["tree_binned_table"](strained, awkward_dir))
    above_union, below_union = plan.split("Union")
    operators = re.findall("Exchange|Join|HashAggregate|SortAggregate", above_union)[
        ::-1
    ]
    assert operators[:5] == [
        "Exchange",
        "Join",
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]
    assert "HashAggregate" in below_union


def test_timestamp_strings_are_parsed_once(spark, awkward_dir):
    readings = QUERIES["probe_readings_aligned"](spark, awkward_dir)
    assert get_executed_plan(readings.filter(year("slot") == 2010)).count("mask(") == 2


def test_nan_preserving_sql_pushes_down_measure_filters(spark, awkward_dir):
    valid_df = QUERIES["sql_file_query"](spark, awkward_dir)
    (pushed_filters,) = re.findall("PushedFilters: .*", get_formatted_plan(valid_df))
    assert all(f"Not(EqualTo({name},-1.0))" in pushed_filters for name in PROBE_COLUMNS)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    assert "EqualTo(kind,precip)" in get_formatted_plan(
        QUERIES["orchard_rainfall"](spark, awkward_dir)
    )
    assert "StringStartsWith(file_name,probes/)" in get_formatted_plan(
        QUERIES["tree_daily_table"](spark, awkward_dir)
    )
    df = QUERIES["depth_series_verdicts"](spark, awkward_dir)
    read_schemas = re.findall("ReadSchema: .*", get_formatted_plan(df))
    assert read_schemas and not any(
        re.search("soil_temp|soil_text|amount", schema) for schema in read_schemas
    )


@pytest.mark.whole_job
def test_unaggregated_readings_use_one_shuffle_for_indexing_and_writing(awkward):
    recipe = load_recipe("fusion_unaggregated_dataset")
    panel = DatasetBuilder(awkward).panel(recipe)
    df = prepare_dataset(panel, recipe, in_ranges=True).rows
    assert re.findall(r"Exchange (\w+)partitioning", get_executed_plan(df)) == ["range"]
    assert_same_rows(df, prepare_dataset(Panel(panel.rows, panel.order), recipe).rows)


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the physical plan of every intermediate table written during the test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(get_executed_plan(writer._df))
        return original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return plans


@pytest.mark.whole_job
def test_panels_in_same_run_parse_probe_files_once(awkward, stored_plans):
    builder = DatasetBuilder(awkward)
    for name in ("fusion_daily_dataset", "fusion_subdaily_dataset"):
        builder.panel(load_recipe(name))
    assert sum("probes/" in plan for plan in stored_plans) == 1


def test_merge_shuffles_readings_once(awkward, tmp_path, stored_plans):
    readings = materialize(oranges.probe_readings(awkward))
    target_table = ReadingTable(awkward.spark, str(tmp_path))
    for feed in ("db", "csv"):
        stored_plans.clear()
        target_table.merge(readings.filter(col("feed") == feed))
        assert [
            plan.count("Exchange hash") for plan in stored_plans if "vmc_10" in plan
        ] == [1]
    assert "Exchange hash" not in get_executed_plan(target_table.read())


def test_build_lists_files_once_and_avoids_per_line_url_decoding(
    awkward, tmp_path, monkeypatch
):
    (tmp_path / "a b.csv").write_text("tree_id,datetime\n1_1_1,2010-06-01\n")
    catalog = awkward | Catalog.from_csv(awkward.spark, {PROBE_FILES: [str(tmp_path)]})
    sources = DatasetBuilder(catalog).sources(load_recipe("fusion_daily_dataset"))
    monkeypatch.setattr(files, "fingerprint", lambda *_: pytest.fail("listed again"))
    lines = oranges.probe_lines(sources)
    assert "UrlCodec" not in get_executed_plan(lines)
    assert [line.file_name for line in lines.collect()] == ["probes/a b.csv"]


def test_ingest_allows_concurrent_file_writer_per_status(
    spark, awkward_dir, monkeypatch
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    limits = []
    original_await = StreamingQuery.awaitTermination

    def await_and_record_limit(query):
        original_await(query)
        limits.append(int(spark.conf.get(conf_key)))

    monkeypatch.setattr(StreamingQuery, "awaitTermination", await_and_record_limit)
    QUERIES["stream_probe_ingest"](spark, awkward_dir)
    # Spark falls back to sort-based writing as soon as the number of open files reaches the limit.
    assert min(limits) > 2
    assert spark.conf.get(conf_key, None) is None


def test_trailing_aggregates_are_computed_only_for_requested_rows(spark):
    grid = spark.range(400).selectExpr(
        "id % 2 AS series",
        "timestamp_ntz '2010-06-01' + make_dt_interval(0, 4 * int(id DIV 2)) AS time",
        "if(id % 5 = 0, NULL, sqrt(id)) AS x",
        "id",
    )
    bins = grid.filter("id % 11 != 3 AND id NOT BETWEEN 100 AND 180")
    requested_df = grid.filter("id % 7 = 0")
    window_args = (bins, ["series"], "time", timedelta(hours=120))
    aggregates = {"mean": avg("x"), "n": count("x")}
    actual = with_trailing_aggregates(
        *window_args, at=requested_df.union(requested_df), **aggregates
    )
    assert "Window" not in get_executed_plan(actual)
    assert_same_rows(
        actual,
        with_trailing_aggregates(*window_args, **aggregates).filter("id % 7 = 0"),
    )


def test_binning_reuses_weather_join_partitioning_for_unskewed_fields(
    strained, awkward_dir
):
    catalog = Catalog.from_parquet(strained, awkward_dir)
    options = load_recipe("fusion_subdaily_dataset").panel
    readings = materialize(oranges.probe_readings(catalog))
    weather = materialize(oranges.halfhourly_weather(catalog.table("halfhourly_meteo")))
    binning_args = (readings, weather, BinGrid(options.bin_width), options.measures)
    field_counts = materialize(
        fusion.count_rows_per_field(catalog, oranges.probe_lines(catalog))
    )
    expected = fusion.aggregate_tree_bins(*binning_args).toArrow()

    unskewed_df = fusion.aggregate_tree_bins(
        *binning_args, field_counts.withColumn(GROUP_ROWS, lit(1))
    )
    assert get_executed_plan(unskewed_df).count("Exchange") == 2
    assert_same_rows(unskewed_df, expected)
    skewed_df = fusion.aggregate_tree_bins(
        *binning_args, field_counts.dropna().orderBy(desc(GROUP_ROWS)).limit(1)
    )
    assert "Union" in get_executed_plan(skewed_df)
    assert_same_rows(skewed_df, expected)


def test_fit_dictionary_does_not_sort_input_rows(table, stored_plans):
    category_days = [("a", 3), ("b", 2), ("a", 1), ("c", 9), ("c", None), (None, 5)]
    rows = [(kind, "tree", day and date(2010, 6, day)) for kind, day in category_days]
    panel = table("kind string, tree_id string, day date", *rows)
    codes = fit_dictionary(panel, ["kind"], ["tree_id", "day"])
    assert collect_sorted_rows(codes, "code", "category") == [
        (0, "c"),
        (1, "a"),
        (2, "b"),
        (3, None),
    ]
    assert "Sort" not in stored_plans[0].rsplit("Exchange", 1)[1]


def test_pivot_partition_count_scales_with_reading_count(
    spark, awkward, awkward_dir, monkeypatch
):
    expected = QUERIES["filled_days"](spark, awkward_dir).toArrow()
    n_readings = awkward.table("soil_moisture").count()
    monkeypatch.setattr(skew, "CHAINED_TASK_ROWS", n_readings // 20)
    filled_df = QUERIES["filled_days"](spark, awkward_dir)
    assert filled_df.rdd.getNumPartitions() >= 20
    assert_same_rows(filled_df, expected)


@pytest.mark.whole_job
def test_non_day_aligned_bins_parse_probe_files_once(spark, awkward_dir, stored_plans):
    QUERIES["fusion_five_hour_panel"](spark, awkward_dir)
    assert sum("probes/" in plan for plan in stored_plans) == 1
