"""Tests for column expressions, checked against known values and Python equivalents."""

import csv
import io
from datetime import date, datetime, timedelta

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col

from rootzone.functions import cells, logic, soil, text, times
from rootzone.workspace import literal_table

hypothesis_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def apply_column_function(session, function, data_type, values):
    df = literal_table(session, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(function(col("x"))).collect()]


def assert_maps(session, function, data_type, expected):
    assert (
        dict(
            zip(
                expected,
                apply_column_function(session, function, data_type, expected),
                strict=True,
            )
        )
        == expected
    )


def test_parse_time_accepts_all_supported_formats(either_session):
    expected = {
        "2010-06-05": datetime(2010, 6, 5),
        "06/05/2010": datetime(2010, 6, 5),
        "  2010-06-05T10:29 ": datetime(2010, 6, 5, 10, 29),
        "06/05/2010 10:29:59": datetime(2010, 6, 5, 10, 29, 59),
        "2010-06-05 10:29:59.9": datetime(2010, 6, 5, 10, 29, 59, 900_000),
        "2010-03-28 02:30:00.000001": datetime(2010, 3, 28, 2, 30, 0, 1),
        "02/29/2008": datetime(2008, 2, 29),
    }
    assert_maps(either_session, times.parse_time, "string", expected)


def test_parse_time_returns_null_for_invalid_input(spark):
    # Synthetic malformed strings, including some that a plain cast would accept.
    invalid = [
        None,
        "",
        "2010",
        "2010-06",
        "2010-6-5",
        "2010-06-31",
        "02/29/2010",
        "13/01/2010",
    ]
    invalid += [
        "2010-06-05 24:00",
        "2010-06-05 10:60",
        "2010-06-05 23:59:60",
        "2010-06-05 10",
    ]
    invalid += [
        "2010-06-05 10:00Z",
        "2010-06-05 10:00:00.1234567",
        "2010-06-05\n",
        "0000-01-01",
    ]
    invalid += ["2010-06-05t10:00", "٢٠١٠-٠٦-٠٥", "today", "9999-99-99"]
    assert_maps(spark, times.parse_time, "string", dict.fromkeys(invalid))


def test_nearest_slot_rounds_ties_to_full_hour(either_session):
    day = datetime(2010, 3, 28)
    minutes = {
        15: 0,
        15 + 1 / 60e6: 30,
        45 - 1 / 60e6: 30,
        45: 60,
        150: 150,
        1425: 1440,
    }
    expected = {
        day + timedelta(minutes=a): day + timedelta(minutes=b)
        for a, b in minutes.items()
    }
    assert_maps(either_session, times.nearest_slot, "timestamp_ntz", expected)


@hypothesis_settings
@given(st.lists(st.datetimes(datetime(1900, 1, 1), datetime(2200, 1, 1)), min_size=40))
def test_slots_and_bins_match_pandas(spark, timestamps):
    series = pd.Series(timestamps).dt
    assert apply_column_function(
        spark, times.nearest_slot, "timestamp_ntz", timestamps
    ) == list(series.round("30min"))
    bins = apply_column_function(
        spark,
        lambda x: times.floor_time(x, timedelta(hours=4)),
        "timestamp_ntz",
        timestamps,
    )
    assert bins == list(series.floor("4h"))


def test_floor_time_aligns_bins_to_origin(spark):
    origin = times.time_literal(date(2010, 6, 1))
    expected = {
        datetime(2010, 6, 2, 0, 59): datetime(2010, 6, 1, 20),
        datetime(2010, 6, 2, 1): datetime(2010, 6, 2, 1),
        datetime(2010, 5, 31, 23): datetime(2010, 5, 31, 19),
    }
    five_hours = timedelta(hours=5)
    assert_maps(
        spark,
        lambda x: times.floor_time(x, five_hours, origin),
        "timestamp_ntz",
        expected,
    )


def test_at_noon_and_calendar_parts_ignore_dst(strained):
    assert_maps(
        strained, times.at_noon, "date", {date(2010, 3, 28): datetime(2010, 3, 28, 12)}
    )

    def extract_parts(timestamp):
        return array(*times.calendar_parts(timestamp, "year", "month", "hour").values())

    assert_maps(
        strained,
        extract_parts,
        "timestamp_ntz",
        {datetime(2010, 3, 28, 2, 30): [2010, 3, 2]},
    )


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {"1": 1.0, " -1.50 ": -1.5, "+.5": 0.5, "2.": 2.0, "2.5E-1": 0.25}
    invalid = [
        None,
        "",
        ".",
        "NA",
        "NaN",
        "Infinity",
        "1e999",
        "-1e999",
        "1d",
        "0x1p3",
        "1 2",
        "1\t",
    ]
    assert_maps(spark, text.parse_number, "string", {**valid, **dict.fromkeys(invalid)})


def test_numeric_keys_are_truncated_to_integer_strings(spark):
    expected = {
        "3": "3",
        "3.0": "3",
        "1.9": "1",
        "-0.5": "0",
        "1e20": f"{10**20}",
        "x": None,
    }
    assert_maps(spark, text.whole_number_key, "string", expected)


def test_id_suffix_returns_last_token(spark):
    expected = {
        "3_2_0": "0",
        "3_12": "12",
        "lone": "lone",
        "a_": "",
        "3_2_0 ": "0 ",
        None: None,
    }
    assert_maps(spark, text.id_suffix, "string", expected)


def test_composite_key_preserves_null_positions(table):
    df = table("a int, b int, c int", (1, None, 2), (1, 2, None))
    keys = [key for (key,) in df.select(text.composite_key("a", "b", "c")).collect()]
    assert keys == ["1_null_2", "1_2_null"]


def test_map_to_constant_falls_back_to_default(spark):
    expected = {"a": "1", "A": "3", None: "3"}
    assert_maps(
        spark, lambda x: logic.map_to_constant(x, {"a": "1"}, "3"), "string", expected
    )


@hypothesis_settings
@given(
    st.lists(
        st.lists(st.text('ab ,"é$\\', max_size=6), min_size=1, max_size=5), min_size=30
    )
)
def test_split_cells_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines = buffer.getvalue().splitlines()
    assert apply_column_function(spark, cells.split_cells, "string", lines) == records
    assert not any(
        apply_column_function(spark, cells.has_unclosed_quote, "string", lines)
    )


def test_unclosed_quote_is_flagged_only_at_cell_start(spark):
    expected = {
        'a,"b': True,
        '"a""': True,
        '"a","b,c': True,
        'a,5" pipe': False,
        '"a"b,c': False,
    }
    assert_maps(spark, cells.has_unclosed_quote, "string", expected)


def test_large_quoted_cell_does_not_cause_stack_overflow(spark):
    cell = 'ab,"' * 100_000
    line = '"' + cell.replace('"', '""') + '",z'
    assert apply_column_function(spark, cells.split_cells, "string", [line]) == [
        [cell, "z"]
    ]
    assert apply_column_function(
        spark, cells.has_unclosed_quote, "string", [line, line[:-3]]
    ) == [False, True]


CURVE_SCHEMA = "struct<alpha: double, n: double, theta_s: double, theta_r: double>"


@pytest.mark.parametrize(
    ("curve", "contents"),
    [
        ((0.005, 1.70, 0.42, 0.11), [0.42, 0.419193, 0.296801, 0.206666]),
        ((0.011, 1.47, 0.45, 0.15), [0.45, 0.446251, 0.305258, 0.245448]),
        ((0.015, 1.40, 0.50, 0.06), [0.50, 0.491326, 0.283862, 0.206870]),
    ],
)
def test_water_content_follows_the_retention_curve(table, curve, contents):
    df = table(
        f"kpa double, vg {CURVE_SCHEMA}",
        *((kpa, curve) for kpa in (0.0, 1.0, -33.0, -100.0)),
    )
    actual = df.select(soil.water_content(soil.pressure_head(df.kpa), df.vg)).collect()
    assert [content for (content,) in actual] == pytest.approx(contents, abs=1e-6)


def test_incomplete_and_invalid_curves_are_unusable(spark):
    invalid = [
        None,
        (0.0, 2, 0.4, 0.1),
        (0.1, 1, 0.4, 0.1),
        (0.1, float("nan"), 0.4, 0.1),
    ]
    expected = {
        (0.1, 2, 0.4, 0.1): True,
        (0.1, 2, 0.4, None): False,
        **dict.fromkeys(invalid, False),
    }
    assert_maps(spark, soil.is_usable_curve, CURVE_SCHEMA, expected)
