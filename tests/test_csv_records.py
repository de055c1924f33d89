"""Tests for multiline CSV records, whose quoted fields contain line breaks."""

import csv
import io
import random
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql.functions import col, when

from rootzone.functions.cells import has_unclosed_quote, split_cells
from rootzone.plans import oranges
from rootzone.queries.oranges.ingest import remarked_probe_ingest
from rootzone.sources import csv_records
from rootzone.sources.csv_files import read_deliveries
from rootzone.sources.deliveries import (
    PROBE_FILES,
    rejected_lines,
    parse_and_validate_lines,
)
from rootzone.sources.locations import Locations
from rootzone.sources.outputs import OutputFolder
from rootzone.sources.schemas import SCHEMAS
from tests.compare import collect_sorted_rows

MULTILINE_PROBE_FILES = replace(PROBE_FILES, quoted_line_breaks=True)

# The remarks and malformed records are synthetic test data.
SPREADSHEET_CSV = (
    '\ufeff"free\ntext",tree_id,datetime,remark\r\n'
    ',a,2010-06-01,"wet,\r\n\r\n""é"" "" x"y""\r\n'
    "\r\n"
    ',b,2010-06-02,5" pipe\n'
    ',c,never,"two\nlines"\n'
    '"\n,d,2010-06-03,looks like a record\n",e,2010-06-04,""\n'
    ',f,2010-06-05,"never closed\n'
    ",g,2010-06-06,swallowed\n"
)


def parse_reference_records(content: str) -> list[tuple]:
    """Return (start line, cells) per record via csv.reader; cells is None for an unclosed quote."""
    reader = csv.reader(io.StringIO(f"{content}\nend", newline="\n"))
    records = []
    line_no = 1
    for cells in reader:
        records.append((line_no, cells or [""]))
        line_no = reader.line_num + 1
    *records, (line_no, last_cells) = records
    return records if last_cells == ["end"] else [*records, (line_no, None)]


@pytest.mark.parametrize(("split_size", "block_lines"), [("2k", 7), ("128m", 10_000)])
def test_records_match_sequential_reader_regardless_of_partitioning(
    spark, tmp_path, monkeypatch, split_size, block_lines
):
    rng, expected = random.Random(0), []
    for i, (size, quote_weight) in enumerate([(9000, 3), (9000, 0.1), *[(30, 3)] * 20]):
        content = (
            "".join(rng.choices('",\naé', [quote_weight, 3, 2, 3, 1], k=size)) + "a"
        )
        (tmp_path / f"{i:02}.csv").write_text(content)
        expected += [
            (f"probes/{i:02}.csv", *record)
            for record in parse_reference_records(content)
        ]
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_size)
    monkeypatch.setattr(csv_records, "BLOCK_LINES", block_lines)
    records = read_deliveries(session, MULTILINE_PROBE_FILES, [str(tmp_path)])
    line = col("line")
    cells = when(~has_unclosed_quote(line), split_cells(line)).alias("cells")
    assert (
        collect_sorted_rows(records.select("file_name", "line_no", cells)) == expected
    )


def test_preserves_multiline_remarks_and_quarantines_malformed_records(spark, tmp_path):
    (tmp_path / "sheet.csv").write_bytes(SPREADSHEET_CSV.encode())
    (tmp_path / "torn.csv").write_text('tree_id,"datetime\na,2010-06-01\n')
    (tmp_path / "empty.csv").touch()
    valid_df = remarked_probe_ingest(spark, [f"{tmp_path}/*.csv"], f"{tmp_path}/out")
    assert collect_sorted_rows(valid_df, "line_no", "n_lines", "tree_id", "remark") == [
        (3, 3, "a", 'wet,\r\n\r\n"é" " xy""'),
        (7, 1, "b", '5" pipe'),
        (10, 3, "e", None),
    ]
    records_df = OutputFolder(spark, f"{tmp_path}/out/probe_records").read("rows")
    assert collect_sorted_rows(
        rejected_lines(records_df), "file_name", "line_no", "reason"
    ) == [
        ("probes/sheet.csv", 8, "bad_datetime"),
        ("probes/sheet.csv", 13, "unclosed_quote"),
        ("probes/torn.csv", 1, "unclosed_quote"),
    ]


def test_multiline_parsing_is_disabled_unless_enabled_in_locations(spark, tmp_path):
    (tmp_path / "a.csv").write_text('tree_id,datetime,remark\na,2010-06-01,"x\ny"\n')
    single_line = Locations(probe_csv=[str(tmp_path)])
    multiline = replace(single_line, quoted_line_breaks=True)
    validated_dfs = (
        oranges.probe_lines(config.open(spark)) for config in (single_line, multiline)
    )
    reasons = [collect_sorted_rows(df, "reason") for df in validated_dfs]
    assert reasons == [[("bad_datetime",), ("unclosed_quote",)], [(None,)]]


def test_rejects_record_over_line_limit_and_reads_next_record(table, monkeypatch):
    monkeypatch.setattr(csv_records, "MOST_RECORD_LINES", 3)
    content = 'tree_id,datetime\n"a\n\n\n",2010-06-01\n"b\n\n",2010-06-01'
    files_df = table(
        SCHEMAS["csv_files"], ("probes/a.csv", datetime(2010, 6, 2), content)
    )
    validated_df = parse_and_validate_lines(files_df, MULTILINE_PROBE_FILES)
    assert collect_sorted_rows(validated_df, "line_no", "reason") == [
        (2, "unclosed_quote"),
        (6, None),
    ]
