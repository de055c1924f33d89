"""Tests for files with missing columns or type mismatches in large tables, streams and uploads."""

import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rootzone import files
from rootzone.errors import SourceError
from rootzone.sources import parquet_checks
from rootzone.sources.batch_log import BatchLog
from rootzone.sources.catalog import Catalog
from rootzone.streaming import probes
from rootzone.streaming.job import TriggerConfig, StreamJob
from rootzone.streaming.uploads import UploadIngestor
from tests import awkward_study
from tests.compare import collect_sorted_rows


def readings(first_id: int) -> pa.Table:
    """Return two synthetic readings: one valid and one with the error sentinel."""
    columns = {"id": [first_id, first_id + 1], "tree_id": ["1_1_1"] * 2}
    columns |= {"datetime": ["2010-06-01"] * 2, "vmc_10": [20.0, -1.0]}
    return pa.table(
        columns | dict.fromkeys(["vmc_30", "vmc_50", "vmc_70"], [21.0, 22.0])
    )


def with_column(table: pa.Table, name: str, values: pa.Array) -> pa.Table:
    return table.drop_columns(name).append_column(name, values)


def write_upload(folder: Path, name: str, table: pa.Table) -> None:
    (folder / name).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, folder / name)


@pytest.fixture
def store(spark, tmp_path):
    """Mount ``tmp_path`` at a ViewFS URI that only Spark's Hadoop file systems can open."""
    mount_table = f"store{uuid.uuid4().hex}"
    config_key = f"fs.viewfs.mounttable.{mount_table}.link./root"
    spark._jsc.hadoopConfiguration().set(config_key, tmp_path.as_uri())
    return f"viewfs://{mount_table}/root"


@pytest.mark.parametrize(
    ("name", "lost"),
    [("plot_log", "logged_at"), ("plot_log", "amount"), ("orchard", "vg.n")],
)
def test_executors_detect_file_with_missing_column(
    spark, tmp_path, store, monkeypatch, name, lost
):
    table = awkward_study.tables()[name]
    driver_reads = []
    read_footer = files.parquet_schema
    monkeypatch.setattr(parquet_checks, "FOOTERS_WORTH_A_JOB", 2)
    monkeypatch.setattr(
        files, "parquet_schema", lambda *a: driver_reads.append(a) or read_footer(*a)
    )
    for file_index in range(10):
        write_upload(tmp_path, f"{name}.parquet/{file_index}.parquet", table)
    null_table = pa.table(
        [pa.nulls(3, field.type) for field in table.schema], table.schema
    )
    write_upload(tmp_path, f"{name}.parquet/nulls [é].parquet", null_table)
    Catalog.from_parquet(spark, store).require([name])
    assert len(driver_reads) == 2

    curves = pa.array([{"alpha": 1.0, "theta_s": 0.4, "theta_r": 0.1}] * len(table))
    invalid_table = (
        with_column(table, "vg", curves) if "." in lost else table.drop_columns(lost)
    )
    write_upload(tmp_path, f"{name}.parquet/7.parquet", invalid_table)
    with pytest.raises(SourceError, match=rf"\['{lost}'\] in viewfs:.*/7.parquet"):
        Catalog.from_parquet(spark, store).require([name])


@pytest.mark.whole_job
@pytest.mark.parametrize(
    ("stream", "late", "fault"),
    [
        (
            probes.stream_probe_ingest,
            readings(3).drop_columns("vmc_70"),
            "lacks the column vmc_70",
        ),
        (
            probes.stream_probe_bins,
            readings(3).drop_columns("tree_id"),
            "lacks the column tree_id",
        ),
        (
            probes.stream_probe_ingest,
            with_column(readings(3), "vmc_10", pa.array(["20", "-1"])),
            "vmc_10 has the wrong type",
        ),
    ],
)
def test_stream_fails_and_reports_late_file_with_invalid_schema(
    spark, tmp_path, store, monkeypatch, stream, late, fault
):
    def read_then_add_late_file(job: StreamJob, table: str):
        monkeypatch.undo()
        stream_df = job.read(table)
        write_upload(tmp_path, f"{table}.parquet/late.parquet", late)
        return stream_df

    write_upload(tmp_path, "vol_water_content.parquet/first.parquet", readings(1))
    monkeypatch.setattr(StreamJob, "read", read_then_add_late_file)
    with pytest.raises(SourceError, match=f"{fault} in viewfs:.*/late.parquet"):
        stream(spark, store, f"{tmp_path}/out")


@pytest.mark.whole_job
@pytest.mark.parametrize("whole_file_bytes", [0, 2**26])
def test_validates_each_upload_schema_independently(
    spark, tmp_path, store, monkeypatch, whole_file_bytes
):
    monkeypatch.setattr(parquet_checks, "WHOLE_FILE_BYTES", whole_file_bytes)
    reordered = (
        readings(3).select(range(6, -1, -1)).append_column("note", pa.array(["a", "b"]))
    )
    uploads = {
        "plain é [1].parquet": readings(1),
        "day=reordered/a.parquet": reordered,
        "narrow.parquet": with_column(readings(0), "id", pa.array([5, 6], pa.int32())),
        "blank.parquet": with_column(readings(7), "tree_id", pa.nulls(2)),
        "empty.parquet": readings(0)[:0],
        "short.parquet": readings(0).drop_columns("vmc_70")[:0],
        "mixed/a.parquet": readings(9),
        "mixed/b.parquet": with_column(readings(0), "vmc_10", pa.array(["20", "x"])),
    }
    for name, table in uploads.items():
        write_upload(tmp_path / "in box", name, table)
    (tmp_path / "in box/torn.parquet").write_text("made up, and no Parquet file")
    ingestor = UploadIngestor(spark, f"{tmp_path}/out")
    ingestor.run(f"{store}/in box")
    assert collect_sorted_rows(ingestor.summary()) == [
        ("blank", "accepted", None, 1),
        ("empty", "accepted", None, 0),
        ("mixed", "wrong_type", "vmc_10", 1),
        ("narrow", "accepted", None, 1),
        ("plain é [1]", "accepted", None, 1),
        ("reordered", "accepted", None, 1),
        ("short", "missing_column", "vmc_70", 0),
        ("torn", "unreadable", None, 0),
    ]
    assert collect_sorted_rows(ingestor.rows(), "id", "vmc_10") == [
        (n, 20) for n in (1, 3, 5, 7, 9)
    ]
    assert ingestor.quarantine().count() == 3


@pytest.mark.whole_job
def test_interrupted_ingest_resumes_without_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch
):
    inbox = tmp_path / "inbox"
    ingestor = UploadIngestor(spark, f"{tmp_path}/out")
    with pytest.raises(SourceError, match="no upload folder"):
        ingestor.run(str(inbox))
    assert ingestor.summary().isEmpty()
    write_upload(inbox, "a.parquet", readings(1))
    commit = files.make_folder

    def interrupt(*_) -> None:
        raise InterruptedError

    for failing_commit in (interrupt, lambda *args: interrupt(commit(*args))):
        monkeypatch.setattr(files, "make_folder", failing_commit)
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            ingestor.run(str(inbox))
    monkeypatch.undo()
    assert BatchLog(spark, f"{tmp_path}/out/table").has(0)

    write_upload(inbox, "b.parquet", readings(3))
    write_upload(inbox, "c.parquet", readings(5).drop_columns("vmc_70"))
    with pytest.raises(
        SourceError, match="c.parquet is refused: missing_column vmc_70"
    ):
        ingestor.run(str(inbox), strict=True, pace=TriggerConfig(files_per_batch=1))
    ingestor.run(str(inbox))
    assert collect_sorted_rows(ingestor.rows(), "id") == [(1,), (3,)]
    assert collect_sorted_rows(ingestor.verdicts(), "upload") == [
        ("a",),
        ("b",),
        ("c",),
    ]
