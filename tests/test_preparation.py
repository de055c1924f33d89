"""Tests for categorical encoding, scaling, dataset splitting and pooling."""

from datetime import date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull

from rootzone.columns import SERIES
from rootzone.operators import encoding, pooling, splits
from rootzone.operators.encoding import decode, encode, fit_dictionary
from rootzone.operators.scaling import SCALER_SCHEMA, fit_scaler, scale, unscale
from rootzone.workspace import compute_aggregates, literal_table
from tests.compare import collect_sorted_rows


def test_codes_follow_first_appearance_and_include_null(table):
    df = table(
        "t int, x string", (4, "b"), (3, None), (2, "a"), (1, "b"), (5, "B"), (6, "")
    )
    dictionary = fit_dictionary(df, ["x"], ["t"])
    encoded_df = encode(df, dictionary, ["x"])
    assert [code for _, code in collect_sorted_rows(encoded_df)] == [0, 1, 2, 0, 3, 4]
    assert collect_sorted_rows(
        decode(encoded_df, dictionary, ["x"])
    ) == collect_sorted_rows(df)


def test_unseen_values_encode_to_null(table):
    dictionary = fit_dictionary(table("x string", ("a",)), ["x"], ["x"])
    encoded_df = encode(table("x string", ("a",), ("new",), (None,)), dictionary, ["x"])
    assert collect_sorted_rows(encoded_df) == [(None,), (None,), (0,)]


def test_large_dictionary_has_contiguous_codes_and_is_not_broadcast(
    strained, monkeypatch
):
    monkeypatch.setattr(encoding, "BROADCAST_BYTES", 1_000)
    df = strained.range(300).withColumns({"many": -col("id"), "few": col("id") % 3})
    columns = ["many", "few"]
    encoded_df = encode(df, fit_dictionary(df.repartition(5), columns, ["id"]), columns)
    assert (
        encoded_df._jdf.queryExecution()
        .sparkPlan()
        .toString()
        .count("BroadcastHashJoin")
        == 1
    )
    assert collect_sorted_rows(encoded_df) == [(n, n, n % 3) for n in range(300)]


def test_scaling_uses_training_range_without_clipping(table):
    schema = "x double, flat double, unseen double"
    train_df = table(schema, (0, 4, None), (10, 4, None), (None, 4, None))
    scaler = fit_scaler(train_df, train_df.columns)
    assert collect_sorted_rows(scaler) == [
        ("flat", 4, 4, False),
        ("unseen", None, None, True),
        ("x", 0, 10, True),
    ]
    scaled_df = scale(
        train_df.union(table(schema, (5, 5, 5), (20, 4, 4))), scaler, train_df.columns
    )
    assert collect_sorted_rows(scaled_df) == [
        (x, None, None) for x in (None, -1, 0, 1, 3)
    ]


def test_empty_training_set_gives_null_scaler_bounds(table):
    assert collect_sorted_rows(fit_scaler(table("x double"), ["x"])) == [
        ("x", None, None, False)
    ]


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(-(10**6), 10**6).map(lambda n: n / 7), min_size=2, unique=True)
)
def test_scaled_training_data_spans_target_range_and_round_trips(spark, values):
    df = literal_table(spark, [(value,) for value in values], "x double")
    scaler = fit_scaler(df, ["x"])
    scaled_df = scale(df, scaler, ["x"])
    assert tuple(scaled_df.agg(F.min("x"), F.max("x")).first()) == (-1, 1)
    restored = [x for (x,) in unscale(scaled_df, scaler, ["x"]).collect()]
    assert restored == pytest.approx(values, abs=1e-9)


def trim_rows_to_labels(df):
    bounds = compute_aggregates(df, **splits.label_bounds("d", isnotnull("y")))
    return splits.trim_to_labels(df, "d", timedelta(hours=120), **bounds)


def test_label_bounds_apply_across_all_series(table):
    labelled_keys = {("x", 10), ("y", 20)}
    series_days = [(s, n) for s in "xy" for n in range(1, 31)]
    df = table(
        "s string, d date, y double",
        *(
            (s, date(2010, 1, n), 1.0 if (s, n) in labelled_keys else None)
            for s, n in series_days
        ),
    )
    retained_keys = [
        (s, d.day) for s, d, _ in collect_sorted_rows(trim_rows_to_labels(df))
    ]
    assert retained_keys == [(s, n) for s, n in series_days if 5 <= n <= 20]
    assert trim_rows_to_labels(df.filter(isnull("y"))).isEmpty()


def test_time_split_shares_rows_but_not_labels_between_val_and_test(table):
    days = [
        date(2008, 12, 20),
        date(2009, 1, 1),
        date(2009, 1, 14),
        date(2009, 1, 15),
        None,
    ]
    df = table("d date, y double", *((day, 1.0) for day in days))
    assert collect_sorted_rows(
        splits.TimeSplit("d", datetime(2009, 1, 1), "y").assign(df)
    ) == [
        (days[0], 1, "train"),
        (days[1], 1, "train"),
        (days[2], None, "test"),
        (days[2], 1, "val"),
        (days[3], None, "val"),
        (days[3], 1, "test"),
    ]


def test_holdout_split_assigns_whole_series_deterministically(either_session):
    fields = {f"s{n}": "1" for n in range(21)} | {"other": "01", "unplaced": None}
    df = literal_table(
        either_session, [*fields.items()] * 2, f"{SERIES} string, field string"
    )

    def assign_splits(df, seed):
        return collect_sorted_rows(
            splits.HoldoutSplit("field", "1", seed).assign(df), SERIES, "split"
        )

    assignments = assign_splits(df, 42)
    assert len(assignments) == 2 * len(set(assignments)) == 2 * len(fields)
    assert (
        sorted(dict(assignments).values())
        == ["test"] * 11 + ["train"] * 2 + ["val"] * 10
    )
    assert assign_splits(df.repartition(5), 42) == assignments
    assert assign_splits(df, 43) != assignments


def test_summary_includes_empty_splits(table):
    df = table(
        f"split string, {SERIES} int, y int", ("train", 1, 1), ("train", 1, None)
    )
    summary = splits.summarize_splits(df, "y")
    assert collect_sorted_rows(summary) == [
        ("test", 0, 0, 0),
        ("train", 2, 1, 1),
        ("val", 0, 0, 0),
    ]


def test_harmonization_renames_columns_in_data_and_fitted_state(table):
    renames = {"a": "b", "absent": "c"}
    df = pooling.harmonize_columns(table("a double", (None,), (1,)), renames, ["b"])
    assert (df.columns, collect_sorted_rows(df)) == (
        ["b", "b_missing"],
        [(None, 1), (1, 0)],
    )
    scaler = table(SCALER_SCHEMA, ("a", 0, 1, False), ("z", 0, 1, False))
    assert collect_sorted_rows(
        pooling.rename_state_columns(scaler, renames), "column_name"
    ) == [("b",), ("z",)]


@pytest.mark.parametrize(
    ("n_series", "offset"), [(0, 1000), (1000, 1000), (1001, 1001)]
)
def test_pooled_series_codes_never_collide(table, n_series, offset):
    entries = [(SERIES, str(code), code) for code in range(n_series)]
    dictionary = table(encoding.DICTIONARY_SCHEMA, *entries, ("treatment", "3", 0))
    assert pooling.compute_code_offset(dictionary) == offset
    offset_codes = [
        code
        for (code,) in collect_sorted_rows(
            pooling.offset_dictionary(dictionary, offset), "code"
        )
    ]
    assert offset_codes == [0, *range(offset, offset + n_series)]
