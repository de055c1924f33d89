"""Tests for cleaning, series quality rules, pivoting, resampling and run detection on small inputs."""

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rootzone.errors import DataQualityError, RecipeError
from rootzone.operators import aggregation, cleaning, quality
from rootzone.operators.aggregation import Measure, aggregate
from rootzone.operators.balance import bounded_running_balance
from rootzone.operators.grids import BINS_PER_CHUNK, BinGrid, densify
from rootzone.operators.history import with_trailing_aggregates
from rootzone.operators.joins import deduplicate_with_counts
from rootzone.operators.reshape import pivot_levels
from rootzone.operators.runs import (
    find_consecutive_date_runs,
    merge_sessions,
    session_fragments,
)
from rootzone.workspace import compute_aggregates
from tests.compare import collect_sorted_rows

FOUR_HOURS = timedelta(hours=4)


def day(offset):
    return date(2009, 12, 1) + timedelta(offset)


def hour(offset):
    return datetime(2010, 6, 1) + timedelta(hours=offset)


def test_drops_rows_with_sentinel_or_null(table):
    df = table("a double, b double", (1, 1), (1, -1), (1, None))
    assert collect_sorted_rows(cleaning.drop_sentinel_rows(df, ["a", "b"], -1)) == [
        (1, 1)
    ]


def test_nullifies_outliers_without_dropping_rows(table):
    df = table("y double", (-2.0,), (-2.01,), (None,))
    assert collect_sorted_rows(cleaning.nullify_below(df, "y", -2.0)) == [
        (None,),
        (None,),
        (-2.0,),
    ]


def test_missing_flags_distinguish_imputed_from_measured_values(table):
    df = table("x double, kind string", (None, None), (1, "DI"))
    filled_df = cleaning.fill_nulls(
        cleaning.flag_missing(df, ["x"]), {"x": 1, "kind": "FI"}
    )
    assert collect_sorted_rows(filled_df) == [(1, "DI", 0), (1, "FI", 1)]
    with pytest.raises(RecipeError, match="type of kind"):
        cleaning.fill_nulls(df, {"kind": 0})


def test_time_corrections_shift_only_listed_records(table):
    df = table("id bigint, at timestamp_ntz", (1, hour(24)), (2, hour(24)), (3, None))
    shifts = dict.fromkeys([1, 3, 9], timedelta(days=-1))
    corrected_df = cleaning.apply_time_corrections(df, "id", "at", shifts)
    assert collect_sorted_rows(corrected_df) == [(1, hour(0)), (2, hour(24)), (3, None)]
    assert collect_sorted_rows(
        cleaning.apply_time_corrections(df, "id", "at", {})
    ) == collect_sorted_rows(df)


def test_unions_feeds_by_name_and_keeps_duplicates(table):
    feeds = (
        table("a int, b int", (1, 2)),
        table("b int, a int", (2, 1)),
        table("b int", (3,)),
    )
    assert collect_sorted_rows(cleaning.union_feeds(*feeds)) == [
        (None, 3),
        (1, 2),
        (1, 2),
    ]


def test_keeps_latest_row_per_key_and_preserves_nulls(table):
    df = table("k int, version int, x int", (1, 1, 5), (1, 2, None), (None, 1, 7))
    latest_df = cleaning.keep_latest(df, ["k"], col("version"))
    assert collect_sorted_rows(latest_df) == [(None, 1, 7), (1, 2, None)]


@pytest.fixture
def counted(table):
    def build_deduplicated_series(**series):
        rows = [
            (name, day(n), value)
            for name, points in series.items()
            for n, value in points
        ]
        return deduplicate_with_counts(
            table("name string, day date, x double", *rows), ["name", "day"]
        )

    return build_deduplicated_series


def test_series_verdict_reports_first_failed_rule(counted):
    valid_points = [(n, -198.9) for n in range(20)]
    daily_df = counted(
        at_the_limit=[*valid_points, (20, -199.0)],
        at_the_limit_and_short=[(0, -200.0)],
        without_values=[(n, None) for n in range(20)],
        nineteen_rows=valid_points[:19],
        with_a_hole=[*valid_points, (21, -5.0)],
        repeat_that_hides_a_hole=[*valid_points, (19, -5.0), (21, -5.0)],
        twenty_rows_by_a_repeat=[*valid_points[:19], (0, -5.0)],
        mostly_null=[(0, -5.0), *((n, None) for n in range(1, 20))],
        sound=valid_points,
    )
    expected = {
        "at_the_limit": "saturated",
        "at_the_limit_and_short": "saturated",
        "without_values": "empty",
        "nineteen_rows": "short",
        "with_a_hole": "gapped",
        "repeat_that_hides_a_hole": "gapped",
        "twenty_rows_by_a_repeat": "gapped",
        "mostly_null": "kept",
        "sound": "kept",
    }
    for check_quality in (quality.series_verdicts, quality.with_verdict):
        verdicts_df = check_quality(
            daily_df, ["name"], "day", "x", quality.SeriesQualityRules()
        )
        assert dict(collect_sorted_rows(verdicts_df, "name", "verdict")) == expected


def test_finds_gaps_and_duplicate_dates(counted):
    day_offsets = {
        "even": [1, 2, 3],
        "hole": [1, 2, 4],
        "repeat": [1, 1, 1, 2],
        "single": [1],
    }
    daily_df = counted(
        **{name: [(n, 0.0) for n in offsets] for name, offsets in day_offsets.items()}
    )
    assert collect_sorted_rows(
        quality.find_irregular_intervals(daily_df, ["name"], "day")
    ) == [
        ("hole", day(2), day(4), 2, 1),
        ("repeat", day(1), day(1), 0, 2),
    ]


def test_drops_series_if_any_row_has_all_missing_flags_set(table):
    flags = [(1, 1, 0, 0), (1, 2, 1, 1), (2, 1, 1, 0), (2, 2, 0, 1)]
    df = table("s int, t int, a int, b int", *flags)
    valid_df = quality.filter_kept_rows(
        quality.with_blackout_verdict(df, ["s"], "t", ["a", "b"])
    )
    assert collect_sorted_rows(valid_df, "s", "t") == [(2, 1), (2, 2)]


def test_duplicate_keys_raise_only_in_strict_mode(table):
    duplicates_df = quality.repeated_keys(
        table("k int", (1,), (1,), (2,), (None,), (None,)), ["k"]
    )
    assert collect_sorted_rows(duplicates_df) == [(None, 2), (1, 2)]
    violations_df, count = quality.report_violations(
        duplicates_df, "repeated keys", strict=False
    )
    assert (collect_sorted_rows(violations_df), count) == (
        collect_sorted_rows(duplicates_df),
        2,
    )
    assert (
        quality.report_violations(duplicates_df.limit(0), "repeated keys", strict=True)[
            1
        ]
        == 0
    )
    with pytest.raises(DataQualityError, match="2 repeated keys"):
        quality.report_violations(duplicates_df, "repeated keys", strict=True)


def test_not_null_check_raises_on_null_values(table):
    df = table("a int, b int", (1, None), (2, 3))
    quality.require_no_nulls(compute_aggregates(df, **quality.null_counts(["a"])))
    with pytest.raises(DataQualityError, match="'b': 1"):
        quality.require_no_nulls(
            compute_aggregates(df, **quality.null_counts(["a", "b"]))
        )


def test_pivot_keeps_declared_levels_and_drops_rows_without_values(table):
    df = table(
        "t int, depth int, x double, y double, site string",
        (1, 30, 1.0, None, "a"),
        (1, 30, 3.0, None, "a"),
        (2, 30, None, 5.0, None),
        (3, 30, None, None, "a"),
        (4, 120, 9.0, 9.0, "a"),
        (None, 30, 9.0, 9.0, "a"),
    )
    wide_df = pivot_levels(df, ["t"], "depth", [30, 60], ["x", "y"])
    assert wide_df.columns == ["t", "x_30", "x_60", "y_30", "y_60", "site"]
    assert collect_sorted_rows(wide_df) == [
        (1, 2.0, None, None, None, "a"),
        (2, None, None, 5.0, None, None),
    ]


def test_aggregates_strings_by_last_value_and_numbers_by_mean(table):
    df = table(
        "k int, t int, s string, x double",
        (1, 3, None, 3),
        (1, 1, "z", 1),
        (1, 2, "b", None),
        (1, 2, "a", None),
        (2, 1, None, None),
    )
    aggregated_df = aggregate(
        df, ["k"], aggregation.measures_by_type(df, ["s", "x"]), "t"
    )
    assert collect_sorted_rows(aggregated_df) == [(1, "b", 2), (2, None, None)]


def test_all_aggregate_functions_ignore_nulls(table):
    rows = [(1, 4, None), (1, 2, 7.0), (1, 1, 4.0), (1, 3, 1.0), (2, 1, None)]
    expected = {
        "mean": (4, None),
        "sum": (12, 0),
        "count": (3, 0),
        "min": (1, None),
        "max": (7, None),
        "median": (4, None),
        "std": (3, None),
        "var": (9, None),
        "nunique": (3, 0),
        "first": (4, None),
        "last": (1, None),
    }
    measures = [Measure("x", name, name) for name in aggregation.FUNCTIONS]
    result_df = aggregate(
        table("k int, t int, x double", *rows), ["k"], measures, "t"
    ).orderBy("k")
    assert {
        name: tuple(v) for name, v in result_df.drop("k").toArrow().to_pydict().items()
    } == expected


def test_scheme_accepts_custom_aggregate_and_uses_last_entry_per_column(table):
    scheme = {"mean": ["x", "y"], lambda column: F.max(column) - F.min(column): ["y"]}
    df = table("k int, x int, y int", (1, 1, 1), (1, 5, 5))
    assert collect_sorted_rows(
        aggregate(df, ["k"], aggregation.measures_from_scheme(scheme))
    ) == [(1, 3, 4)]


def test_rejects_invalid_aggregations_and_bin_widths(table):
    with pytest.raises(RecipeError, match="mode"):
        Measure("x", "mode")
    with pytest.raises(RecipeError, match="time column"):
        aggregate(table("k int, x int"), ["k"], [Measure("x", "last")])
    with pytest.raises(RecipeError, match="seconds"):
        BinGrid.fit(table("k int"), ["k"], "t", timedelta(0))


def test_bins_align_to_first_midnight_per_key_when_width_does_not_divide_day(table):
    df = table("k int, t timestamp_ntz", (1, hour(7)), (1, hour(26)), (2, hour(26)))
    binned_df = BinGrid.fit(df, ["k"], "t", timedelta(hours=5)).assign(df, "t", "bin")
    assert collect_sorted_rows(binned_df, "k", "bin") == [
        (1, hour(5)),
        (1, hour(25)),
        (2, hour(24)),
    ]


def test_empty_bins_have_zero_sums_and_null_means(table):
    readings = [(1, hour(0), 1), (1, hour(3.5), 3), (1, hour(8), 5)]
    df = table("k int, t timestamp_ntz, x int", *readings)
    measures = [Measure("x", "mean", "mean"), Measure("x", "sum", "sum")]
    bins_df = aggregate(
        BinGrid(FOUR_HOURS).assign(df, "t", "bin"), ["k", "bin"], measures
    )
    assert collect_sorted_rows(
        densify(bins_df, ["k"], "bin", FOUR_HOURS, zeros=["sum"])
    ) == [
        (1, hour(0), 2, 4),
        (1, hour(4), None, 0),
        (1, hour(8), 5, 5),
    ]


@pytest.mark.parametrize("last", [0, BINS_PER_CHUNK, 3 * BINS_PER_CHUNK + 1])
def test_densify_fills_gaps_of_any_length(table, last):
    bins_df = table("k int, bin timestamp_ntz", *{(1, hour(0)), (1, hour(4 * last))})
    dense_df = densify(bins_df, ["k"], "bin", FOUR_HOURS)
    assert collect_sorted_rows(dense_df) == [
        (1, hour(4 * index)) for index in range(last + 1)
    ]


def test_trailing_window_is_time_based_and_excludes_current_row(table):
    bins_df = table(
        "k int, t timestamp_ntz", *((1, hour(n)) for n in (0, 4, 8, 20)), (2, hour(6))
    )
    counts_df = with_trailing_aggregates(
        bins_df, ["k"], "t", timedelta(hours=8), n=F.count("*")
    )
    assert [n for *_, n in collect_sorted_rows(counts_df)] == [0, 1, 2, 0, 0]


def test_date_runs_break_at_gaps_but_not_year_boundaries(table):
    daily_df = table("k int, d date", *((1, day(n)) for n in (29, 30, 31, 33)))
    runs_df = find_consecutive_date_runs(daily_df, ["k"], "d")
    assert collect_sorted_rows(runs_df) == [
        (1, day(29), day(31), 3),
        (1, day(33), day(33), 1),
    ]


def test_session_continues_when_gap_equals_threshold(table):
    timestamps = [hour(1), hour(1), hour(5), hour(9) + timedelta.resolution]
    readings_df = table(
        "k int, t timestamp_ntz", *((1, timestamp) for timestamp in timestamps)
    )
    fragments_df = session_fragments(readings_df, ["k"], "t", FOUR_HOURS)
    sessions_df = merge_sessions(fragments_df, ["k"], FOUR_HOURS)
    assert collect_sorted_rows(sessions_df) == [
        (1, hour(1), hour(5), 3),
        (1, timestamps[-1], timestamps[-1], 1),
    ]


def test_bounded_running_balance_matches_iterative_reference(table):
    rng = random.Random(3)
    changes = [
        (k, day(n), rng.uniform(-k, k)) for k in (1, 30) for n in range(900) if n % 11
    ]
    expected, levels = [], {}
    for key, _, change in changes:
        expected.append(levels.get(key, 0) + change)
        levels[key] = min(20, max(0, expected[-1]))
    daily_df = table("k int, d date, change double", *reversed(changes))
    actual = collect_sorted_rows(
        bounded_running_balance(daily_df, ["k"], "d", col("change"), 20)
    )
    assert [row[2] for row in actual] == pytest.approx(expected, abs=1e-9)
    assert all(level == min(20, max(0, balance)) for *_, balance, level in actual)
