"""Tests for each pear and orange pipeline step, using synthetic data and hand-computed results."""

from datetime import date, datetime, timedelta

import pytest

from rootzone.columns import SERIES, SPLIT, TIME_INDEX
from rootzone.queries.datasets import steps as dataset_steps
from rootzone.queries.oranges import steps as orange_steps
from rootzone.queries.pears import steps as pear_steps
from tests.compare import collect_sorted_rows

pytestmark = pytest.mark.whole_job

NAN = float("nan")
TREE, UNREGISTERED = "1_1_5", "9_9_6"
HELD_OUT_TREE_IDS = ["1_1_1", "2_1_1", "3_1_1"]


def june_date(day: int, year: int = 2010) -> date:
    return date(year, 6, 1) + timedelta(day - 1)


def at(day: int, hour: float = 0, year: int = 2010) -> datetime:
    return datetime(year, 6, 1) + timedelta(day - 1, hours=hour)


def make_season_readings(
    sensor_id: int, year: int, moisture: float, overrides: dict[int, tuple]
) -> list[tuple]:
    """Return 20 daily readings; ``overrides`` maps a day to its moisture and temperature."""
    return [
        (sensor_id, june_date(n, year), year, *overrides.get(n, (moisture, 15)))
        for n in range(1, 21)
    ]


@pytest.fixture(scope="module")
def pears(spark, study):
    """Build pear data with a day missing one depth (plot 1), moisture (2) or all measures (3)."""
    data_dir = study(
        orchard=[(1, "home", None, None, None)],
        plot=[(1, 1, None), (2, 1, None), (3, 1, None), (4, 9, None)],
        field_sensor=[
            (1, 1, 30),
            (2, 1, 60),
            (3, 1, 120),
            (4, 2, 30),
            (5, 3, 30),
            (6, 4, 30),
        ],
        station_daily=[
            ("e", at(n, 0, y), "eto", 4) for n in range(1, 21) for y in (2008, 2009)
        ],
        soil_moisture=[
            *make_season_readings(1, 2008, -9, {1: (-19, 15), 2: (NAN, None)}),
            *make_season_readings(2, 2008, -20, {}) * 2,
            *make_season_readings(3, 2008, -50, {}),
            *make_season_readings(4, 2008, -99, {2: (None, 15)}),
            *make_season_readings(5, 2009, -29, {2: (None, None)}),
            *(
                row
                for orphan_id in (6, 7, None)
                for row in make_season_readings(orphan_id, 2008, -1, {})
            ),
        ],
    )
    return spark, data_dir


def test_resolved_readings_keep_duplicates_and_drop_orphans(pears):
    location_cols = ["sensor_id", "orchard_id", "orchard_name", "plot_id", "depth_cm"]
    assert collect_sorted_rows(
        pear_steps.resolved_readings(*pears).groupBy(location_cols).count()
    ) == [
        (1, 1, "home", 1, 30, 20),
        (2, 1, "home", 1, 60, 40),
        (3, 1, "home", 1, 120, 20),
        (4, 1, "home", 2, 30, 20),
        (5, 1, "home", 3, 30, 20),
    ]


def test_pivot_leaves_missing_values_null_and_drops_empty_days(pears):
    result_df = pear_steps.pivoted_days(*pears).filter("day(measurement_date) <= 2")
    measure_cols = ["avg_moist_30", "avg_moist_60", "avg_moist_90", "avg_soil_temp_30"]
    assert collect_sorted_rows(
        result_df, "plot_id", "measurement_date", *measure_cols
    ) == [
        (1, june_date(1, 2008), -19, -20, None, 15),
        (1, june_date(2, 2008), None, -20, None, None),
        (2, june_date(1, 2008), -99, None, None, 15),
        (2, june_date(2, 2008), None, None, None, 15),
        (3, june_date(1, 2009), -29, None, None, 15),
    ]


def test_nulls_are_flagged_and_imputed_and_day_without_moisture_flags_plot_year(pears):
    result_df = pear_steps.filled_days(*pears).filter("day(measurement_date) <= 2")
    imputed_cols = [
        "avg_moist_30",
        "avg_moist_30_missing",
        "avg_moist_60",
        "avg_soil_temp_30",
    ]
    assert collect_sorted_rows(result_df, "plot_id", *imputed_cols, "blacked_out") == [
        (1, -19, 0, -20, 15, False),
        (1, 1, 1, -20, -10, False),
        (2, -99, 0, 1, 15, True),
        (2, 1, 1, 1, 15, True),
        (3, -29, 0, 1, 15, False),
    ]


def test_pear_data_is_scaled_by_training_range_including_imputed_values(pears):
    result_df = dataset_steps.pear_side_of_pool(*pears)
    group_cols = [SPLIT, SERIES, "avg_moist_30", "avg_moist_30_missing", "avg_moist_60"]
    assert collect_sorted_rows(result_df.groupBy(group_cols).count()) == [
        ("test", 1, -2, 0, None, 19),
        ("train", 0, -1, 0, None, 1),
        ("train", 0, 0, 0, None, 18),
        ("train", 0, 1, 1, None, 1),
        ("val", 1, -2, 0, None, 19),
    ]


@pytest.fixture(scope="module")
def oranges(spark, study):
    """Build orange readings around a time-rounding tie, plus one that rounds to the next day."""
    times = [(TREE, "01 11:45"), (TREE, "01 11:44"), (TREE, "01 23:45")]
    times += [(UNREGISTERED, "02 12:00"), (UNREGISTERED, "03 16:00")]
    weather = [("12:00", 20, 50), ("12:00", 22, None), ("11:30", 18, NAN)]
    irrigation = ["date,plot_id,field_id,treatment,irr_mm", "2010-06-02,7,5,3,8"]
    irrigation += [
        f"2010-06-01,7,5,{values}" for values in ("3,2", "3,4", "3.0,5", "1,9")
    ]
    labels = [
        (1, TREE, -1, "3"),
        (1, TREE, -1, "3"),
        (1, TREE, -2.5, "3"),
        (1, TREE, -1.5, "1"),
    ]
    labels += [
        (2, UNREGISTERED, -2, "3"),
        (3, UNREGISTERED, -3, "3"),
        (9, TREE, -1, "3"),
    ]
    data_dir = study(
        trees=[(TREE, "7")],
        vol_water_content=[
            (row_id, tree_id, f"2010-06-{time_str}", 1, 2, 3, 4)
            for row_id, (tree_id, time_str) in enumerate(times)
        ],
        halfhourly_meteo=[
            (row_id, None, f"2010-06-01 {time_str}", "5", *measures, *[None] * 5)
            for row_id, (time_str, *measures) in enumerate(weather)
        ],
        csv_files=[("irrigation/a.csv", at(9), "\n".join(irrigation))],
        tree_swp=[(str(june_date(day)), *label) for day, *label in labels],
    )
    return spark, data_dir


def test_unregistered_tree_readings_are_kept_with_null_plot(oranges):
    assert collect_sorted_rows(
        orange_steps.readings_with_plots(*oranges), "row_no", "slot", "plot_id"
    ) == [
        (0, at(1, 12), "7"),
        (1, at(1, 11.5), "7"),
        (2, at(2), "7"),
        (3, at(2, 12), None),
        (4, at(3, 16), None),
    ]


def test_reading_joins_all_weather_rows_in_its_time_slot(oranges):
    result_df = orange_steps.readings_with_slot_weather(*oranges)
    assert collect_sorted_rows(
        result_df, "row_no", "weather_id", "avg_temp", "avg_humidity"
    ) == [
        (0, 0, 20, 50),
        (0, 1, 22, None),
        (1, 2, 18, None),
        *((row_no, None, None, None) for row_no in (2, 3, 4)),
    ]


def test_bin_requires_both_temperature_and_humidity(oranges):
    result_df = orange_steps.bins_with_weather(*oranges)
    assert collect_sorted_rows(result_df, "datetime", "avg_temp", "avg_humidity") == [
        (at(1, 12), 21, 50)
    ]


def test_bin_joins_each_full_irrigation_amount_by_reading_date(oranges):
    assert collect_sorted_rows(
        orange_steps.bins_with_irrigation(*oranges), "datetime", "irr_mm"
    ) == [
        *((start, mm) for start in (at(1, 8), at(1, 12), at(2)) for mm in (2, 4)),
        (at(2, 12), 0),
        (at(3, 16), 0),
    ]


def test_only_noon_bin_is_labelled(oranges):
    assert collect_sorted_rows(
        orange_steps.bins_with_labels(*oranges), "datetime", "avg_swp"
    ) == [
        (at(1, 8), None),
        (at(1, 12), -2.5),
        (at(1, 12), -1),
        (at(2), None),
        (at(2, 12), -2),
        (at(3, 16), None),
    ]


def test_tree_day_joins_distinct_labels_with_matching_treatment(oranges):
    assert collect_sorted_rows(orange_steps.tree_days_with_labels(*oranges)) == [
        (TREE, june_date(1), "3", -2.5),
        (TREE, june_date(1), "3", -1),
        (UNREGISTERED, june_date(2), "3", -2),
        (UNREGISTERED, june_date(3), "3", -3),
    ]


def test_labels_below_lower_bound_are_nulled_without_dropping_rows(oranges):
    result_df = orange_steps.tree_days_without_outliers(*oranges)
    assert collect_sorted_rows(result_df, "date", "avg_swp", "was_outlier") == [
        (june_date(1), None, True),
        (june_date(1), -1, False),
        (june_date(2), -2, False),
        (june_date(3), None, True),
    ]


def test_labelled_period_ignores_outliers_and_labels_without_readings(oranges):
    assert collect_sorted_rows(orange_steps.labelled_period(*oranges)) == [
        (june_date(1), june_date(2))
    ]


@pytest.fixture(scope="module")
def panel(spark, study):
    """Build a panel where one tree spans the lookback start, cutoff, mid-July and last label."""
    moisture_by_day = {24: 99, 25: 10, 30: 20, 31: 30, 44: 40, 45: 50, 46: 99}
    readings = [(TREE, *measurement) for measurement in moisture_by_day.items()]
    readings += [(tree_id, 30, 20) for tree_id in HELD_OUT_TREE_IDS]
    labels = {30: -1, 31: -2, 44: -1.5, 45: -0.5}
    data_dir = study(
        vol_water_content=[
            (row_id, tree_id, str(june_date(day)), moisture, 5, 3, 1)
            for row_id, (tree_id, day, moisture) in enumerate(readings)
        ],
        tree_swp=[(str(june_date(day)), TREE, mpa, "3") for day, mpa in labels.items()],
    )
    return spark, data_dir


def test_series_sizes_count_only_rows_in_labelled_period(panel):
    assert collect_sorted_rows(dataset_steps.series_sizes(*panel)) == [
        ("1_1_1_2010", 1, 0),
        ("1_1_5_2010", 5, 4),
        ("2_1_1_2010", 1, 0),
        ("3_1_1_2010", 1, 0),
    ]


def test_encoding_follows_tree_order_and_preserves_measures(panel):
    result_df = dataset_steps.encoded_panel(*panel).filter("date = '2010-06-30'")
    assert collect_sorted_rows(result_df, "tree_id", SERIES, "treatment", "vmc_10") == [
        ("1_1_1", 0, 0, 20),
        ("1_1_5", 1, 0, 20),
        ("2_1_1", 2, 0, 20),
        ("3_1_1", 3, 0, 20),
    ]


def test_val_and_test_share_post_cutoff_rows_but_have_disjoint_labels(panel):
    result_df = dataset_steps.panel_split_by_time(*panel).filter(
        f"{SERIES} = '{TREE}_2010'"
    )
    assert collect_sorted_rows(result_df, TIME_INDEX, "date", SPLIT, "avg_swp") == [
        (0, date(2010, 6, 25), "train", None),
        (1, date(2010, 6, 30), "train", -1),
        (2, date(2010, 7, 1), "train", -2),
        (3, date(2010, 7, 14), "test", None),
        (3, date(2010, 7, 14), "val", -1.5),
        (4, date(2010, 7, 15), "test", -0.5),
        (4, date(2010, 7, 15), "val", None),
    ]


def test_split_sizes(panel):
    expected = [("test", 2, 1, 1), ("train", 6, 4, 2), ("val", 2, 1, 1)]
    assert collect_sorted_rows(dataset_steps.split_sizes(*panel)) == expected


def test_held_out_field_series_alternate_between_test_and_val_in_shuffled_order(panel):
    *held_out_rows, train_row = collect_sorted_rows(
        dataset_steps.shuffled_series(*panel), "field_id", "turn", SERIES
    )
    field_ids, ranks, series_ids = zip(*held_out_rows, strict=True)
    assert (field_ids, ranks, train_row) == (
        ("1",) * 3,
        (0, 1, 2),
        ("5", 0, f"{TREE}_2010"),
    )
    assert sorted(series_ids) == [f"{tree_id}_2010" for tree_id in HELD_OUT_TREE_IDS]

    expected = [
        *zip(series_ids, ["test", "val", "test"], strict=True),
        *[(f"{TREE}_2010", "train")] * 5,
    ]
    assert collect_sorted_rows(
        dataset_steps.panel_split_by_field(*panel), SERIES, SPLIT
    ) == sorted(expected)


def test_scaling_ranges_use_only_training_rows(panel):
    assert collect_sorted_rows(dataset_steps.training_ranges(*panel)) == [
        ("avg_swp", -2, -1, True),
        ("eto_mm", None, None, True),
        ("irr_mm", 0, 0, False),
        ("precip_mm", None, None, True),
        ("temp", None, None, True),
        ("vmc_10", 10, 30, False),
        ("vmc_30", 5, 5, False),
        ("vmc_50", 3, 3, False),
        ("vmc_70", 1, 1, False),
    ]


def test_pooled_orange_data_is_unclipped_and_flags_constant_depth_as_missing(panel):
    result_df = dataset_steps.orange_side_of_pool(*panel).filter(
        f"{SERIES} = 1 AND {SPLIT} != 'test'"
    )
    flag_cols = ["avg_moist_30_missing", "avg_moist_60_missing"]
    assert collect_sorted_rows(
        result_df, TIME_INDEX, "avg_moist_30", "avg_moist_60", *flag_cols, "swp_mpa"
    ) == [
        (0, -1, None, 0, 1, None),
        (1, 0, None, 0, 1, 1),
        (2, 1, None, 0, 1, -1),
        (3, 2, None, 0, 1, 0),
        (4, 3, None, 0, 1, None),
    ]
