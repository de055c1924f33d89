"""Tests for staging, output folders and upsert tables, including recovery from interrupted jobs."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from datetime import date, datetime
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, count, lit, raise_error

from rootzone import files, workspace
from rootzone.errors import StorageError
from rootzone.plans import oranges
from rootzone.plans.incremental import DailyMeans, ReadingTable
from rootzone.queries import plain_sql
from rootzone.sources import outputs
from rootzone.sources.outputs import OutputFolder
from rootzone.sources.upserts import Partitioning, UpsertTable
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql

JUNE, JULY = date(2010, 6, 5), date(2010, 7, 5)
ROW_SCHEMA = "k int, d date, x int"


def get_input_folder(df) -> Path:
    return Path(urlsplit(df.inputFiles()[0]).path).parent


def with_failing_column(df):
    return df.withColumn("x", raise_error(lit("stopped")).cast("int"))


def test_staging_scope_uses_shared_root_and_cleans_up_only_its_own_tables(spark):
    def stage_table():
        return get_input_folder(workspace.materialize(spark.range(3)))

    existing_dir = stage_table()
    root = Path(urlsplit(workspace.shared_root(spark)).path)
    with workspace.staging_scope():
        staged_dirs = [
            stage_table(),
            *workspace.run_concurrently(spark, stage_table, stage_table),
        ]
        assert all(folder.exists() for folder in staged_dirs)
    assert {folder.parent for folder in staged_dirs} == {root}
    assert not any(folder.exists() for folder in staged_dirs)
    assert existing_dir.exists()


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(StorageError, match="spark.checkpoint.dir"):
        workspace.shared_root(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("kept", [0, 3])
def test_observed_metrics_are_correct_even_with_empty_output(spark, kept):
    metrics = workspace.ObservedMetrics(spark.range(5), n=count("*"))
    workspace.materialize(
        metrics.rows.filter(col("id") < kept).groupBy(col("id") % 2).count()
    )
    assert metrics.result() == {"n": 5}


@pytest.fixture
def output(spark, tmp_path):
    """Return a factory that reopens the same output folder, simulating a separate job."""
    return lambda: OutputFolder(spark, str(tmp_path))


def write(folder, data_df, state_df):
    with folder.replacing() as writer:
        writer.parquet("data", data_df)
        writer.json("state", state_df)
    return Path(folder.location())


def test_failed_build_is_never_visible_and_preserves_previous_build(output, table):
    old_df = table("x int", (1,))
    new_df = table("x int", (2,))
    with pytest.raises(PySparkException, match="stopped"):
        write(output(), old_df, with_failing_column(old_df))
    with pytest.raises(StorageError, match="not written to its end"):
        output().read("data")
    write(output(), old_df, old_df)
    with pytest.raises(PySparkException, match="stopped"):
        write(output(), new_df, with_failing_column(new_df))
    assert (
        collect_sorted_rows(output().read("data"))
        == collect_sorted_rows(output().read("state"))
        == [(1,)]
    )
    write(output(), new_df, new_df)
    assert (
        collect_sorted_rows(output().read("data"))
        == collect_sorted_rows(output().read("state"))
        == [(2,)]
    )
    assert output().obsolete_folders() == []


def test_later_commit_fails_when_builds_overlap(output, table):
    for value in (1, 2):
        with pytest.raises(StorageError, match="Another run has replaced"):
            with output().replacing() as slow_writer:
                slow_writer.parquet("data", table("x int", (0,)))
                write(output(), *[table("x int", (value,))] * 2)
        assert collect_sorted_rows(output().read("data")) == [(value,)]
        assert output().obsolete_folders() == []


def test_exactly_one_concurrent_build_commits(output):
    barrier = Barrier(6)

    def run_build(build_id: int) -> int | None:
        with suppress(StorageError):
            with output().replacing() as writer:
                writer.notes["by"] = build_id
                barrier.wait()
            return build_id
        return None

    for _ in range(5):
        with ThreadPoolExecutor(6) as pool:
            assert [*filter(None, pool.map(run_build, range(1, 7)))] == [
                output().notes()["by"]
            ]


def test_crash_right_after_commit_preserves_build_and_allows_next_build(
    output, tmp_path
):
    def run_build(build_id: int) -> None:
        with output().replacing() as writer:
            writer.notes["by"] = build_id

    run_build(1)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(files, "write_json", None)
        run_build(2)
    assert output().notes() == {"by": 2}
    run_build(3)
    assert output().notes() == {"by": 3}


def test_output_from_other_writers_is_reported_but_not_deleted(
    output, table, tmp_path, monkeypatch, caplog
):
    df = table("x int", (1,))
    unmanaged_file = tmp_path / "data"
    unmanaged_file.write_text("someone's work")
    previous_build_dir = write(output(), df, df)
    monkeypatch.setattr(outputs, "_own_builds", {})
    assert write(output(), df, df) != previous_build_dir
    assert output().obsolete_folders() == [str(previous_build_dir)]
    assert previous_build_dir.name in caplog.text
    assert unmanaged_file.exists()


def test_json_state_round_trips_losslessly(spark, table, tmp_path):
    values = [(None, None), ("", 0.1 + 0.2), (' "é"\n', 5e-324), ("null", float("inf"))]
    output = OutputFolder(spark, str(tmp_path))
    with output.replacing() as writer:
        writer.json("state", table("s string, x double", *values))
    assert collect_sorted_rows(output.read("state")) == values


@pytest.fixture
def keyed(spark, table, tmp_path):
    return UpsertTable(
        spark, str(tmp_path), table(ROW_SCHEMA).schema, ["k"], Partitioning("d"), 4
    )


def test_upsert_table_inserts_updates_and_deletes(keyed, table):
    assert (keyed.position, collect_sorted_rows(keyed.read())) == (None, [])
    keyed.upsert(table(ROW_SCHEMA, (None, JUNE, 0), (1, JUNE, 1), (2, JULY, 2)))
    keyed.upsert(
        table(ROW_SCHEMA, (None, JUNE, 5), (3, JULY, 3)),
        deleted=table(ROW_SCHEMA, (2, JULY, 2)),
    )
    keyed.upsert(
        table(ROW_SCHEMA, (2, JULY, None)), deleted=table(ROW_SCHEMA, (3, JULY, 3))
    )
    assert collect_sorted_rows(keyed.read()) == [
        (None, JUNE, 5),
        (1, JUNE, 1),
        (2, JULY, None),
    ]
    assert collect_sorted_rows(
        keyed.lookup(table("k int, d date", (1, JUNE), (9, JUNE)))
    ) == [(1, JUNE, 1)]
    end_of_july_df = table("d date", (date(2010, 7, 31),))
    assert collect_sorted_rows(keyed.read(partitions_of=end_of_july_df)) == [
        (2, JULY, None)
    ]


def test_upsert_table_rejects_changed_partitioning(spark, keyed, table):
    keyed.upsert(table(ROW_SCHEMA, (1, JUNE, 1)))
    with pytest.raises(StorageError, match="other keys or partitions"):
        UpsertTable(
            spark, keyed.path, keyed.schema, ["k"], Partitioning("d", "day")
        ).read()


def test_upsert_is_atomic_and_idempotent(keyed, table):
    keyed.upsert(table(ROW_SCHEMA, (1, JUNE, 1)), position=0)
    batch_df = table(ROW_SCHEMA, (1, JUNE, 2))
    with pytest.raises(PySparkException, match="stopped"):
        keyed.upsert(with_failing_column(batch_df), position=1)
    assert (keyed.position, collect_sorted_rows(keyed.read())) == (0, [(1, JUNE, 1)])
    keyed.upsert(batch_df, position=1)
    keyed.upsert(table(ROW_SCHEMA, (1, JUNE, 99)), position=1)
    assert (keyed.position, collect_sorted_rows(keyed.read())) == (1, [(1, JUNE, 2)])


def test_batches_are_compacted_into_single_base(keyed, table):
    for batch_id in range(4):
        keyed.upsert(table(ROW_SCHEMA, (batch_id % 3, JUNE, batch_id)))
    assert collect_sorted_rows(keyed.read()) == [
        (0, JUNE, 3),
        (1, JUNE, 1),
        (2, JUNE, 2),
    ]
    obsolete_dirs = keyed.obsolete_folders()
    assert len(obsolete_dirs) == 4
    assert not any(
        folder in file for file in keyed.read().inputFiles() for folder in obsolete_dirs
    )
    keyed.compact()
    assert not any(Path(folder).exists() for folder in obsolete_dirs)
    assert keyed.read().count() == 3


@pytest.mark.whole_job
def test_reading_merge_is_order_independent_and_idempotent(
    awkward, awkward_dir, tmp_path
):
    readings_df = workspace.materialize(oranges.probe_readings(awkward))
    is_late = col("delivered_at") > lit(datetime(2010, 8, 1))
    for predicate in (is_late, col("feed") == "db", ~is_late, is_late):
        ReadingTable(awkward.spark, str(tmp_path)).merge(readings_df.filter(predicate))
    assert_same_rows(
        ReadingTable(awkward.spark, str(tmp_path)).read().drop("delivered_at"),
        run_sql(plain_sql.build_statements()["probe_feeds_merge"], awkward_dir),
    )


@pytest.mark.whole_job
def test_daily_means_resume_without_double_counting(awkward, awkward_dir, tmp_path):
    def open_daily_means():
        return DailyMeans(awkward.table("vol_water_content"), str(tmp_path))

    for last_id in (50, 50, 9_000, 20):
        open_daily_means().load_through(last_id)
    (last_pending_id,) = open_daily_means().pending_loads(1)
    open_daily_means().load_through(last_pending_id)
    assert open_daily_means().pending_loads(3) == []
    expected = run_sql(plain_sql.build_statements()["daily_means_refresh"], awkward_dir)
    assert_same_rows(open_daily_means().read(), expected)
