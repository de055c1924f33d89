"""Tests that streaming output matches batch output regardless of arrival order or restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from rootzone.queries import plain_sql
from rootzone.queries.index import all_queries
from rootzone.sources.quarantine import quarantined
from rootzone.sources.upserts import UpsertTable
from rootzone.streaming.job import TriggerConfig
from tests import awkward_study
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql

pytestmark = pytest.mark.whole_job

STREAMED_TABLES = {
    "stream_probe_weather_join": ["vol_water_content", "halfhourly_meteo"],
    "stream_scaled_readings": ["vol_water_content"],
    "stream_probe_ingest": ["vol_water_content"],
    "stream_probe_bins": ["vol_water_content"],
    "stream_latest_tree_state": ["vol_water_content"],
    "stream_logger_sessions": ["vol_water_content"],
    "stream_csv_arrivals": ["csv_files"],
    "stream_label_intake": ["tree_swp"],
    "stream_depth_profile": ["soil_moisture"],
    "stream_sensor_health": ["soil_moisture"],
}


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    """Run each job on two deliveries of shuffled files; return futures of its folder and results.

    Each upsert table fails once, after its second batch is written but before the stream
    checkpoints it, which forces a replay of that batch.
    """
    sources = awkward_study.tables()
    queries = all_queries()
    failed_paths = set()
    original_upsert = UpsertTable.upsert

    def upsert_and_fail_once(table, rows, position, deleted=None):
        original_upsert(table, rows, position, deleted)
        if position == 1 and table.path not in failed_paths:
            failed_paths.add(table.path)
            raise InterruptedError("made to stop")

    def run_job(name, folder):
        def run_with_retry():
            try:
                trigger = TriggerConfig(files_per_batch=1)
                return queries[name](
                    spark, str(folder / "in"), str(folder / "out"), trigger
                ).toArrow()
            except StreamingQueryException as error:
                assert "made to stop" in str(error)
                return run_with_retry()

        stream_sources = {table: sources[table] for table in STREAMED_TABLES[name]}
        awkward_study.write(
            {t: sources[t] for t in sources.keys() - stream_sources}, folder / "in"
        )
        awkward_study.write(stream_sources, folder / "in", only_part=0)
        initial_result = run_with_retry()
        for part in range(1, awkward_study.N_FILES):
            awkward_study.write(stream_sources, folder / "in", only_part=part)
        return folder / "out", initial_result, run_with_retry()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(UpsertTable, "upsert", upsert_and_fail_once)
        return {
            name: pool.submit(run_job, name, tmp_path_factory.mktemp(name))
            for name in STREAMED_TABLES
        }


@pytest.mark.parametrize(
    "name", sorted(STREAMED_TABLES.keys() - {"stream_scaled_readings"})
)
def test_final_stream_result_matches_batch_result(finished, awkward_dir, name):
    _, initial_result, final_result = finished[name].result()
    assert initial_result != final_result
    assert_same_rows(
        final_result, run_sql(plain_sql.build_statements()[name], awkward_dir)
    )


def test_saved_scaling_ranges_stay_fixed_as_readings_arrive(finished, awkward_dir):
    _, initial_result, final_result = finished["stream_scaled_readings"].result()
    raw_pdf = run_sql(
        plain_sql.build_statements()["stream_probe_ingest"], awkward_dir
    ).to_pandas()
    joined_pdf = final_result.to_pandas().merge(raw_pdf, on="id", validate="one_to_one")
    assert (
        initial_result.num_rows
        < final_result.num_rows
        == len(raw_pdf)
        == len(joined_pdf)
    )
    assert joined_pdf.vmc_10_x.corr(joined_pdf.vmc_10_y) == pytest.approx(1, abs=1e-12)


def test_invalid_readings_are_quarantined_once_with_reason(spark, finished, awkward):
    output_dir, _, valid_rows = finished["stream_probe_ingest"].result()
    quarantined_df = quarantined(
        spark.read.parquet(str(output_dir / "probe_ingest" / "table"))
    )
    counts = dict(collect_sorted_rows(quarantined_df.groupBy("reason").count()))
    assert counts == {"bad_time": 7, "no_tree": 1, "null": 2, "sentinel": 1}
    assert (
        valid_rows.num_rows + sum(counts.values())
        == awkward.table("vol_water_content").count()
    )


def test_invalid_labels_and_csv_lines_are_quarantined(spark, finished):
    labels_path = finished["stream_label_intake"].result()[0] / "label_intake" / "table"
    counts_df = (
        quarantined(spark.read.parquet(str(labels_path))).groupBy("reason").count()
    )
    expected = {"bad_avg_swp": 2, "bad_date": 1, "bad_treatment": 1, "bad_tree_id": 1}
    assert dict(collect_sorted_rows(counts_df)) == expected
    quarantine_path = (
        finished["stream_csv_arrivals"].result()[0] / "csv_arrivals" / "quarantine"
    )
    assert UpsertTable.open(spark, str(quarantine_path)).read().count() == 10


def test_job_with_trigger_interval_runs_until_stopped(spark, awkward_dir, tmp_path):
    name = "stream_sensor_health"
    trigger = TriggerConfig(interval="1 second")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            all_queries()[name], spark, awkward_dir, str(tmp_path), trigger
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            live_rows = (
                UpsertTable.open(spark, f"{tmp_path}/sensor_health/table")
                .read()
                .toArrow()
            )
            assert not future.done()
        finally:
            query.stop()
    assert_same_rows(future.result(), live_rows)
    assert_same_rows(
        live_rows, run_sql(plain_sql.build_statements()[name], awkward_dir)
    )


def test_micro_batches_do_not_read_or_rewrite_unaffected_partitions(spark, study):
    def add_input_files(
        data_dir: str, row_id: int, tree_id: str, timestamp: str
    ) -> None:
        reading = (row_id, tree_id, timestamp, row_id, 2, 3, 4)
        awkward_study.add_file(data_dir, "vol_water_content", [reading])
        if row_id % 11 == 0:
            weather = (row_id, None, timestamp, "5", *[row_id] * 7)
            awkward_study.add_file(data_dir, "halfhourly_meteo", [weather])

    def check_job(name: str) -> None:
        query, data_dir = all_queries()[name], study()
        add_input_files(data_dir, 0, "1_1_5", "2010-05-01 12:00")
        query(spark, data_dir, f"{data_dir}/out")
        old_files = {
            f: f.read_bytes() for f in Path(data_dir).glob("out/*/*/rows-*/*/*.parquet")
        }
        assert old_files
        for row_id in range(1, 35):
            add_input_files(
                data_dir, row_id, "1_2_5", f"2010-07-01 {row_id % 4 * 5:02}:00"
            )
        # Corrupt the existing files while later batches run, so that any attempt to read one fails.
        for file, content in old_files.items():
            file.write_bytes(bytes(len(content)))
        result_df = query(
            spark, data_dir, f"{data_dir}/out", TriggerConfig(files_per_batch=1)
        )
        for file, content in old_files.items():
            file.write_bytes(content)
        assert_same_rows(
            result_df, run_sql(plain_sql.build_statements()[name], data_dir)
        )
        active_files = {Path(file).name for file in result_df.inputFiles()}
        assert len(active_files) < 10 and active_files & {
            file.name for file in old_files
        }

    job_names = [
        "stream_probe_bins",
        "stream_logger_sessions",
        "stream_probe_weather_join",
    ]
    with ThreadPoolExecutor(len(job_names)) as pool:
        list(pool.map(check_job, job_names))
