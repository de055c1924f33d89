"""Tests that skew handling preserves results and distributes hot keys across tasks."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    least,
    lit,
    median,
    monotonically_increasing_id,
    raise_error,
    spark_partition_id,
)

from rootzone.operators.aggregation import (
    FUNCTIONS,
    Measure,
    aggregate,
    aggregate_joined,
)
from rootzone.operators.grids import BinGrid
from rootzone.operators.joins import (
    attach_all,
    attach_counted,
    left_join_lookup,
    inner_join_lookup,
)
from rootzone.operators.ordering import number_rows, position
from rootzone.operators.skew import (
    find_skewed_groups,
    compute_group_sizes,
    may_have_skewed_keys,
    get_top_skewed_groups,
    join_group_totals,
)
from rootzone.plans.fusion import readings_with_plots
from rootzone.sources.catalog import Catalog
from rootzone.workspace import literal_table, materialize
from tests.compare import assert_same_rows, collect_sorted_rows


def make_skewed_df(session, value_col: str, size: int):
    """Build a DataFrame in which most rows share one key and many are exact duplicates."""
    rng = random.Random(size)
    keys = ["hot"] * 12 + [None, None, *"abcdef"]
    values = [1.0] * 8 + [None, 2.5, -3.0, 8.0]
    rows = [(rng.choice(keys), rng.choice(values)) for _ in range(size)]
    return literal_table(
        session, [*rows, (value_col, 1.0)], f"k string, {value_col} double"
    )


def largest_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_only_groups_above_threshold_are_skewed(spark, strained):
    rows = [(1,)] * 10 + [(2,)] * 11 + [(None,)] * 12
    skewed_groups = find_skewed_groups(literal_table(strained, rows, "k int"), ["k"])
    assert collect_sorted_rows(skewed_groups) == [(None, 12), (2, 11)]
    assert find_skewed_groups(literal_table(spark, rows, "k int"), ["k"]) is None


def test_row_numbers_for_skewed_groups_match_window_function(strained):
    df = make_skewed_df(strained, "x", 150)
    expected = df.withColumn("n", position(["k"], ["x"]))
    assert_same_rows(number_rows(df, ["k"], ["x"], "n"), expected)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_plain_join(strained, how):
    left_df = make_skewed_df(strained, "x", 30)
    right_df = make_skewed_df(strained, "y", 120)
    assert_same_rows(
        attach_all(left_df, right_df, ["k"], how), left_df.join(right_df, "k", how)
    )


@pytest.mark.parametrize(("n_rows", "n_copies"), [(1, 900), (300, 120)])
def test_salted_join_spreads_hot_key_across_partitions(strained, n_rows, n_copies):
    left_df = literal_table(strained, [("hot",)] * n_rows, "k string")
    right_df = literal_table(strained, [("hot", 1.0)] * n_copies, "k string, y double")
    assert largest_partition_fraction(left_df.join(right_df, "k", "left")) == 1
    assert largest_partition_fraction(attach_all(left_df, right_df, ["k"])) < 0.5


def test_left_join_lookup_with_hot_keys_matches_plain_join(strained):
    df = make_skewed_df(strained, "x", 400)
    for lookup_keys in (["hot", "a", None], ["b"]):
        lookup_df = literal_table(
            strained, [(key, 7) for key in lookup_keys], "k string, y int"
        )
        actual = left_join_lookup(
            df, lookup_df, ["k"], get_top_skewed_groups(compute_group_sizes(df, ["k"]))
        )
        assert_same_rows(actual, df.join(lookup_df, "k", "left"))


@pytest.mark.parametrize("known", [["hot", "a", None], ["b"], []])
def test_inner_join_lookup_matches_plain_join(either_session, known):
    df = make_skewed_df(either_session, "x", 400)
    lookup_df = literal_table(
        either_session, [(key, None) for key in known], "k string, y int"
    )
    assert_same_rows(inner_join_lookup(df, lookup_df, ["k"]), df.join(lookup_df, "k"))


def test_skips_key_counts_when_lookup_is_auto_broadcast(spark, table):
    unreadable_df = spark.range(1).select(
        raise_error("was read").cast("long").alias("k")
    )
    assert inner_join_lookup(
        unreadable_df, table("k long, y int", (1, 2)), ["k"]
    ).columns == ["k", "y"]


def test_hot_sensor_key_is_spread_across_partitions_without_aqe_or_auto_broadcast(
    spark,
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    readings = session.range(250_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id % 1000) AS sensor_id", "id AS value"
    )
    sensors = session.range(1000).selectExpr("id AS sensor_id", "id % 7 AS plot_id")

    def max_task_fraction(joined_df) -> float:
        tagged_df = materialize(joined_df.withColumn("task", spark_partition_id()))
        return (
            max(size for _, size in tagged_df.groupBy("task").count().collect())
            / 250_000
        )

    assert max_task_fraction(readings.join(sensors, "sensor_id")) > 0.5
    assert max_task_fraction(inner_join_lookup(readings, sensors, ["sensor_id"])) < 0.2


def test_hot_tree_key_is_spread_across_partitions_without_aqe_or_auto_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    readings = session.range(250_000, numPartitions=8).selectExpr(
        "string(if(id % 2 = 0, 0, id % 100)) AS tree_id",
        "timestamp_ntz '2010-06-01' + make_dt_interval(0, 0, 0, id) AS slot",
    )
    trees = literal_table(
        session, [("0", "hot plot")], "tree_id string, plot_id string"
    )
    grid = BinGrid.fit(readings, ["tree_id"], "slot", timedelta(hours=5))

    def max_hot_key_fraction(joined_df, added_col: str) -> float:
        tagged_df = materialize(joined_df.withColumn("task", spark_partition_id()))
        hot_key_df = tagged_df.filter((col("tree_id") == "0") & isnotnull(added_col))
        sizes = [size for _, size in hot_key_df.groupBy("task").count().collect()]
        assert sum(sizes) == 125_000
        return max(sizes) / sum(sizes)

    assert max_hot_key_fraction(readings.join(trees, "tree_id", "left"), "plot_id") == 1
    assert max_hot_key_fraction(grid.assign(readings, "slot", "bin"), "bin") < 0.2
    catalog = Catalog.from_frames(session, trees=trees)
    assert max_hot_key_fraction(readings_with_plots(readings, catalog), "plot_id") < 0.2


@pytest.mark.parametrize("how", ["left", "inner"])
def test_attach_counted_matches_join_row_counts(spark, how):
    left_df = make_skewed_df(spark, "x", 30)
    right_df = make_skewed_df(spark, "y", 120)
    counted_df = attach_counted(
        left_df.withColumn("n_rows", lit(1)), right_df, ["k"], how
    )
    joined_df = left_df.join(right_df, "k", how)
    assert collect_sorted_rows(
        counted_df.groupBy("k").sum("n_rows")
    ) == collect_sorted_rows(joined_df.groupBy("k").count())


@pytest.mark.parametrize("size", [200, 201])
def test_medians_of_skewed_groups_are_exact(strained, size):
    rng = random.Random(size)
    rows = [(rng.choice([1, 1, 1, None]), rng.random(), None) for _ in range(size)]
    df = literal_table(strained, [*rows, (2, 5.0, 6.0)], "k int, x double, y double")
    measures = [
        Measure("x", "median"),
        Measure("x", "max", "top"),
        Measure("y", "median"),
    ]
    expected = df.groupBy("k").agg(median("x"), F.max("x"), median("y"))
    assert_same_rows(
        aggregate(df, ["k"], measures), expected.toDF("k", "x", "top", "y")
    )


@pytest.mark.parametrize(
    "functions", [("mean", "sum", "count", "min", "max", "first", "last"), FUNCTIONS]
)
def test_weighted_aggregation_matches_join_then_aggregate(spark, functions):
    row_id = monotonically_increasing_id()
    df = (
        make_skewed_df(spark, "x", 60)
        .coalesce(1)
        .withColumns({"bin": row_id % 20, "t": row_id % 3})
    )
    covariates = make_skewed_df(spark, "y", 25)
    measures = [
        Measure(column, f, f"{f}_{column}") for column in "xy" for f in functions
    ]
    assert_same_rows(
        aggregate_joined(df, covariates, ["k"], ["bin"], measures, "t"),
        aggregate(df.join(covariates, "k", "left"), ["bin"], measures, "t"),
    )


def test_join_group_totals_lets_aqe_split_skewed_partition(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = session.range(20_000, numPartitions=8).withColumn("k", least("id", lit(50)))
    totals = df.groupBy("k").count()
    both_sides_filter = col("id") + col("count") > 0
    assert (
        largest_partition_fraction(df.join(totals, "k").filter(both_sides_filter)) > 0.9
    )
    assert (
        largest_partition_fraction(
            join_group_totals(df, totals, ["k"]).filter(both_sides_filter)
        )
        < 0.2
    )


def test_detects_hot_key_among_unique_keys(spark):
    df = spark.range(400_000)
    assert may_have_skewed_keys(df.withColumn("k", least("id", lit(250_000))), ["k"])
    assert not may_have_skewed_keys(df, ["id"])
    assert not may_have_skewed_keys(df.limit(0), ["id"])
