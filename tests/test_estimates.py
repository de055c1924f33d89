"""Tests for sketches, clustering, fits and models against brute-force results or invariants."""

import random
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql.functions import avg, col

from rootzone.columns import SERIES, TIME_INDEX
from rootzone.operators.calibration import fit_offsets
from rootzone.operators.clustering import assign_clusters, fit_centroids
from rootzone.operators.regression import correlation, fit_grouped_regressions
from rootzone.plans.models import fit_and_score
from rootzone.queries import plain_sql
from rootzone.queries.datasets import models
from rootzone.queries.oranges import profiles
from rootzone.queries.pears.sensors import sensor_offset_calibration
from rootzone.sources.datasets import StoredDataset
from rootzone.sources.outputs import OutputFolder
from rootzone.sources.schemas import PROBE_COLUMNS
from rootzone.workspace import literal_table
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql

SQL = plain_sql.build_statements()


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.whole_job
def test_approx_quantiles_are_observed_values_within_half_percent_rank_error(
    spark, data_dir
):
    readings = (
        run_sql(SQL["stream_probe_ingest"], data_dir).to_pandas().groupby("field_id")
    )
    quantiles = profiles.approx_probe_quantiles(spark, data_dir).collect()
    assert len(quantiles) == readings.ngroups * 4 * 7
    for field, depth, percentile, n_values, value in quantiles:
        values = readings.get_group(field)[f"vmc_{depth}"].to_numpy()
        assert n_values == len(values) and value in values
        assert (values < value).sum() <= (percentile / 100 + 0.005) * n_values + 1
        assert (values <= value).sum() >= (percentile / 100 - 0.005) * n_values - 1


@pytest.mark.whole_job
def test_coverage_counts_are_within_five_percent(spark, data_dir):
    sql = f"""
        SELECT date_trunc('month', date)::DATE, count(*), count(DISTINCT tree_id),
               count(DISTINCT (tree_id, date)), count(DISTINCT (tree_id, slot))
        FROM ({SQL["stream_probe_ingest"]}) GROUP BY 1 ORDER BY 1
    """
    expected = [
        (
            month,
            n_readings,
            *(pytest.approx(count, rel=0.05, abs=2) for count in distinct),
        )
        for month, n_readings, *distinct in map(
            dict.values, run_sql(sql, data_dir).to_pylist()
        )
    ]
    assert (
        collect_sorted_rows(profiles.approx_coverage_counts(spark, data_dir))
        == expected
    )


@pytest.mark.whole_job
def test_clusters_converge_with_inertia_at_most_quintile_baseline(spark, data_dir):
    actual = profiles.moisture_profile_clusters(spark, data_dir).toArrow()
    expected = (
        run_sql(SQL["tree_daily_table"], data_dir)
        .select(actual.column_names[:6])
        .drop_null()
    )
    assert_same_rows(actual.select(expected.column_names), expected)

    pdf = actual.to_pandas()
    points = pdf[list(PROBE_COLUMNS)]
    centroids = (
        pdf.filter(regex="^c").drop_duplicates().set_index("cluster").sort_index()
    )
    assert (
        list(centroids.index) == list(range(5))
        and centroids.centre_10.is_monotonic_increasing
    )
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_dist = distances[pdf.index, pdf.cluster]
    np.testing.assert_allclose(assigned_dist, distances.min(axis=1), atol=1e-6)
    np.testing.assert_allclose(centroids, points.groupby(pdf.cluster).mean(), atol=0.05)
    quintiles = points.groupby(
        pd.qcut(points.sum(axis=1).rank(method="first"), 5, labels=False)
    )
    assert (assigned_dist**2).sum() <= (
        (points - quintiles.transform("mean")) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize(
    "distinct", [[], [(0.1, 0.7)], [(0.1, 0.7), (0.4, 0.4), (0.7, 0.1)]]
)
def test_fewer_than_k_distinct_points_each_get_a_cluster(table, distinct):
    points_df = table("x double, y double", *distinct * 3)
    centroids = fit_centroids(points_df, ["x", "y"], k=5)
    assigned_df = (
        assign_clusters(points_df, ["x", "y"], centroids).drop("centre").distinct()
    )
    assert collect_sorted_rows(assigned_df) == [
        (*point, i) for i, point in enumerate(distinct)
    ]


def least_squares_offsets(readings: pd.DataFrame) -> pd.Series:
    """Return the minimum-norm least-squares offsets from one group's full design matrix."""
    design = pd.get_dummies(readings.sensor).astype(float)
    centred = design - design.groupby(readings.day).transform("mean")
    return pd.Series(
        np.linalg.lstsq(centred, readings.value, rcond=1e-10)[0], design.columns
    )


@pytest.mark.whole_job
def test_sensor_offsets_match_direct_least_squares_fit(spark, data_dir):
    daily_means_sql = """
        SELECT plot_id, depth_cm, sensor_id AS sensor, measurement_date AS day,
               avg(soil_moisture) AS value
        FROM soil_moisture JOIN field_sensor USING (sensor_id)
        WHERE nullif(soil_moisture, 'NaN') > -199 GROUP BY ALL
    """
    daily_means = run_sql(daily_means_sql, data_dir).drop_null().to_pandas()
    groups = daily_means.groupby(["plot_id", "depth_cm"])
    expected = pd.concat(
        least_squares_offsets(group) for _, group in groups
    ).sort_index()
    actual = (
        sensor_offset_calibration(spark, data_dir).toPandas().set_index("sensor_id")
    )
    assert actual.n_days.to_dict() == daily_means.sensor.value_counts().to_dict()
    np.testing.assert_allclose(actual.offset_kpa.sort_index(), expected, atol=1e-3)


def test_offsets_are_fitted_per_connected_component(either_session):
    rng = random.Random(5)
    days = {sensor: range(3 * sensor, 3 * sensor + 4) for sensor in range(5)}
    days |= {10: range(50, 60), 11: range(55, 70), 20: range(90, 95)}
    rows = [
        (1, sensor, day, rng.uniform(-90, -10))
        for sensor in days
        for day in days[sensor]
    ]
    df = literal_table(
        either_session, rows, "place int, sensor int, day int, value double"
    )
    actual = collect_sorted_rows(
        fit_offsets(df, ["place"], "sensor", "day", "value"), "sensor", "offset"
    )
    expected = least_squares_offsets(df.toPandas()).to_dict()
    assert dict(actual) == pytest.approx(expected, abs=1e-3)


def test_job_count_is_bounded_regardless_of_sensor_chain_length(spark, table):
    def fit_and_count_jobs(length: int) -> int:
        rows = [(1, n, day, n - day**2) for n in range(length) for day in (n, n + 1)]
        df = table("place int, sensor int, day int, value double", *rows)
        spark.sparkContext.setJobGroup(f"chain of {length}", "")
        offsets_df = fit_offsets(df, ["place"], "sensor", "day", "value")
        actual = dict(offsets_df.select("sensor", "offset").collect())
        assert actual == pytest.approx(
            {n: n - (length - 1) / 2 for n in range(length)}, abs=1e-6
        )
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(f"chain of {length}")
        )

    with ThreadPoolExecutor(1) as thread_pool:
        assert max(thread_pool.map(fit_and_count_jobs, [3, 200])) < 20


def test_grouped_regressions_match_numpy_and_are_null_for_small_or_singular_groups(
    table,
):
    rng = np.random.default_rng(2)
    u, v, noise = rng.normal(size=(3, 12))
    groups = {
        "collinear": (u, 2 * u + 1, noise),
        "constant": (u, np.full(12, 0.1), noise),
        "exact": (u, v, 1 + 2 * u - 3 * v),
        "few": (u[:9], v[:9], noise[:9]),
        "noisy": (u, v, u + noise),
    }
    rows = [
        (name, *row)
        for name, columns in groups.items()
        for row in zip(*columns, strict=True)
    ]
    points_df = table("k string, u double, v double, y double", *rows)
    fits_df = fit_grouped_regressions(points_df, ["k"], ("u", "v"), "y")
    coefficients, (rss,), *_ = np.linalg.lstsq(np.c_[np.ones(12), u, v], u + noise)
    null_fit = [None] * 4
    assert {name: fit for name, _, *fit in fits_df.collect()} == {
        "collinear": null_fit,
        "constant": null_fit,
        "exact": pytest.approx([1, 2, -3, 0], abs=1e-9),
        "few": null_fit,
        "noisy": pytest.approx([*coefficients, np.sqrt(rss / 12)]),
    }


def test_correlation_is_null_unless_both_columns_vary(table):
    rows = [(1, 1, 2), (1, 2, 0), (2, 0.1, 1), (2, 0.1, 2), (2, 0.1, 4), (3, 1, 1)]
    result_df = (
        table("k int, x double, y double", *rows)
        .groupBy("k")
        .agg(correlation("x", "y"))
    )
    assert dict(result_df.collect()) == {1: pytest.approx(-1), 2: None, 3: None}


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


@pytest.mark.whole_job
@pytest.mark.parametrize(
    ("query", "dataset", "target"),
    [
        (models.depth_label_model, "depth_profile_dataset", "swp_mpa"),
        (models.fusion_label_model, "fusion_subdaily_dataset", "avg_swp"),
        (models.pooled_label_model, "pooled_dataset", "swp_mpa"),
        (models.holdout_label_model, "fusion_holdout_dataset", "avg_swp"),
    ],
)
def test_models_score_all_labelled_eval_rows_and_outperform_mean_baseline(
    spark, sample_dir, tmp_path, query, dataset, target
):
    scored = query(spark, sample_dir, str(tmp_path))
    labelled = (
        StoredDataset(spark, str(tmp_path / dataset)).rows().dropna(subset=target)
    )
    is_train = col("split") == "train"
    expected = collect_sorted_rows(
        labelled.where(~is_train), SERIES, TIME_INDEX, target
    )
    assert collect_sorted_rows(scored, SERIES, TIME_INDEX, "label") == expected
    (train_mean,), pdf = (
        labelled.where(is_train).agg(avg(target)).first(),
        scored.toPandas(),
    )
    assert rmse(pdf.prediction - pdf.label) <= 0.7 * rmse(train_mean - pdf.label)


DATASET_SCHEMA = (
    f"split string, {SERIES} bigint, {TIME_INDEX} bigint, x double, flat int, y double"
)


def test_saved_model_predicts_without_label_leakage(table, tmp_path):
    train_rows = [("train", 0, n, n, 1, 2 * n + 1) for n in range(5)]
    eval_rows = [
        ("val", 0, 5, None, None, 4),
        ("test", 0, 6, 6, 1, -87),
        ("test", 0, 7, 7, 1, None),
    ]
    scored = fit_and_score(
        table(DATASET_SCHEMA, *train_rows, *eval_rows),
        "y",
        ["x", "flat"],
        str(tmp_path),
    )
    predictions = dict(collect_sorted_rows(scored, TIME_INDEX, "prediction"))
    assert predictions == pytest.approx({5: 1, 6: 13}, abs=1e-3)
    output = OutputFolder(scored.sparkSession, str(tmp_path))
    saved_model = LinearRegressionModel.load(f"{output.location()}/model")
    assert saved_model.coefficients[0] == pytest.approx(2, abs=1e-3)
    rmse_by_split = {
        error["split"]: error["rmse"] for error in output.notes()["errors"]
    }
    assert rmse_by_split == pytest.approx({"val": 3, "test": 100}, abs=1e-3)


def test_predictions_are_null_without_training_labels(table, tmp_path):
    df = table(DATASET_SCHEMA, ("train", 0, 0, 1, 1, None), ("val", 0, 1, 1, 1, 0.5))
    assert collect_sorted_rows(fit_and_score(df, "y", ["x"], str(tmp_path))) == [
        ("val", 0, 1, 0.5, None)
    ]


def test_near_constant_training_features_do_not_affect_predictions(table, tmp_path):
    train_rows = [("train", 0, n, -1 + n * 1e-12, 1, n) for n in range(5)]
    df = table(DATASET_SCHEMA, *train_rows, ("val", 0, 5, 1, 0, 0))
    scored = fit_and_score(df, "y", ["flat", "x"], str(tmp_path))
    assert collect_sorted_rows(scored, "prediction") == [(pytest.approx(2),)]
