"""Tests for reading source tables, CSV deliveries, databases and SQL queries."""

import os
import sqlite3
from bisect import bisect_left
from contextlib import closing
from datetime import UTC, date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from rootzone.errors import RecipeError, SourceError
from rootzone.plans import oranges
from rootzone.queries import plain_sql
from rootzone.queries.index import all_queries
from rootzone.sources import csv_files, deliveries
from rootzone.sources.catalog import Catalog
from rootzone.sources.database import JdbcDatabase
from rootzone.sources.deliveries import (
    IRRIGATION_FILES,
    PROBE_FILES,
    rejected_lines,
    parse_and_validate_lines,
)
from rootzone.sources.extract import extract_tables
from rootzone.sources.outputs import OutputFolder
from rootzone.sources.quarantine import accepted, write_with_quarantine
from rootzone.sources.schemas import SCHEMAS
from rootzone.sources.sql import SqlQuery
from rootzone.sources.sqlite import SqliteDatabase, shares
from tests import awkward_study
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql

NOON = datetime(2010, 6, 27, 12)


def test_tables_conform_to_declared_schema(spark, table):
    source_df = table("extra int, plot_id int, TREE_ID string", (0, 7, "a"))
    trees_df = Catalog.from_frames(spark, trees=source_df).table("trees")
    assert (trees_df.columns, collect_sorted_rows(trees_df)) == (
        ["tree_id", "plot_id"],
        [("a", "7")],
    )


def test_nan_is_read_as_null_even_in_undeclared_tables(spark, table):
    catalog = Catalog.from_frames(spark, own=table("x double", (float("nan"),), (1,)))
    assert collect_sorted_rows(catalog.table("own")) == [(None,), (1,)]


def test_errors_identify_missing_directories_tables_and_columns(spark, table, tmp_path):
    with pytest.raises(SourceError, match="nowhere"):
        Catalog.from_parquet(spark, str(tmp_path / "nowhere"))
    catalog = Catalog.from_frames(spark, trees=table("tree_id string"))
    with pytest.raises(SourceError, match="orchard, plot"):
        catalog.require(["plot", "trees", "orchard"])
    with pytest.raises(SourceError, match="plot_id"):
        catalog.table("trees")


def test_csv_fields_are_mapped_by_per_file_header(awkward):
    lines_df = parse_and_validate_lines(awkward.table("csv_files"), PROBE_FILES)
    malformed_file_df = lines_df.filter(col("file_name") == "probes/mangled.csv")
    columns = [
        "line_no",
        "tree_id",
        "read_at",
        "treatment",
        "vmc_10",
        "vmc_30",
        "vmc_50",
    ]
    assert collect_sorted_rows(accepted(malformed_file_df), *columns)[:4] == [
        (2, "5_1_2", NOON, None, -1.0, 25.0, None),
        (3, '5,"x"_2', NOON, "1", 0.5, None, None),
        (6, "5_1_2", NOON.replace(hour=14), None, None, None, None),
        (8, "5_1_2", NOON.replace(hour=16), None, None, None, None),
    ]
    assert collect_sorted_rows(
        rejected_lines(malformed_file_df), "line_no", "reason"
    ) == [
        (5, "unclosed_quote"),
        (7, "too_many_cells"),
        (9, "bad_tree_id"),
        (13, "bad_datetime"),
        (14, "bad_tree_id"),
    ]


def test_line_numbers_are_consecutive_across_blocks(table):
    line_numbers = range(2, 2 * deliveries.BLOCK_LINES + 5)
    content = "\n".join(
        ["tree_id,datetime", *(f"{number},2010-06-27" for number in line_numbers)]
    )
    lines_df = parse_and_validate_lines(
        table(SCHEMAS["csv_files"], ("probes/a.csv", NOON, content)), PROBE_FILES
    )
    assert collect_sorted_rows(lines_df, "line_no", "tree_id") == [
        (number, str(number)) for number in line_numbers
    ]


def test_every_line_is_written_once_as_accepted_or_quarantined(
    spark, awkward, tmp_path
):
    lines_df = parse_and_validate_lines(awkward.table("csv_files"), PROBE_FILES)
    accepted_df = write_with_quarantine(lines_df, str(tmp_path))
    build_dir = OutputFolder(spark, str(tmp_path)).location()
    quarantined_df = spark.read.parquet(f"{build_dir}/rows/status=quarantined")
    assert accepted_df.count() + quarantined_df.count() == lines_df.count()
    assert collect_sorted_rows(
        quarantined_df, "file_name", "line_no", "reason", "line"
    ) == collect_sorted_rows(rejected_lines(lines_df))


def test_csv_file_names_are_relative_to_common_parent_directory(spark, tmp_path):
    file = tmp_path / "drop box" / "2010" / "é 1+1%.csv"
    file.parent.mkdir(parents=True)
    file.write_bytes("\ufefftree_id\r\né\r\n".encode())
    file.with_name("notes.txt").write_text("not a delivery")
    file.with_name("nothing é [1].csv").touch()
    (tmp_path / "named.txt").write_text("a,b")
    paths = [
        f"{tmp_path}/drop box",
        f"{tmp_path}/*/2010/*.csv",
        f"{tmp_path}/named.txt",
    ]
    lines_df = csv_files.read_deliveries(spark, PROBE_FILES, paths)
    assert collect_sorted_rows(lines_df, "file_name", "line_no", "header") == [
        ("probes/drop box/2010/nothing é [1].csv", 1, [""]),
        ("probes/drop box/2010/é 1+1%.csv", 1, ["tree_id"]),
        ("probes/drop box/2010/é 1+1%.csv", 2, ["tree_id"]),
        ("probes/named.txt", 1, ["a", "b"]),
    ]
    with pytest.raises(SourceError, match="absent.csv"):
        csv_files.read_deliveries(spark, PROBE_FILES, [str(tmp_path / "absent.csv")])


@pytest.mark.whole_job
@pytest.mark.parametrize("block_size", ["1k", "128m"])
def test_csv_files_yield_same_rows_regardless_of_partition_size(
    spark, study, tmp_path, monkeypatch, block_size
):
    revisions = [f"2010-06-27,{number % 7},{number}" for number in range(900)]
    revisions[600:600] = ["", "never,1,1"]
    large_csv = "\r\n".join(["\ufeffdatetime,tree_id,vmc_10", *revisions])
    file_records = [
        tuple(row.values()) for row in awkward_study.tables()["csv_files"].to_pylist()
    ]
    file_records += [
        ("probes/long.csv", NOON, large_csv),
        ("probes/more.csv", NOON, f"{large_csv}\n"),
    ]
    for name, delivered_at, content in file_records:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content.encode())
        os.utime(tmp_path / name, (0, delivered_at.replace(tzinfo=UTC).timestamp()))

    session = spark.newSession()
    data_dir = study(csv_files=file_records)
    session.conf.set("spark.sql.files.maxPartitionBytes", block_size)
    parquet_catalog = Catalog.from_parquet(session, data_dir)
    feeds = {
        layout: [f"{tmp_path}/{layout.folder}"]
        for layout in (PROBE_FILES, IRRIGATION_FILES)
    }
    csv_catalog = parquet_catalog | Catalog.from_csv(session, feeds)
    assert_same_rows(
        oranges.probe_lines(csv_catalog), oranges.probe_lines(parquet_catalog)
    )
    rejected = collect_sorted_rows(rejected_lines(oranges.probe_lines(csv_catalog)))
    assert ("probes/long.csv", 603, "bad_datetime", "never,1,1") in rejected

    monkeypatch.setattr(Catalog, "from_parquet", lambda *_: csv_catalog)
    for name in ("irrigation_csv_ingest", "csv_delivery_audit", "probe_feeds_merge"):
        expected = run_sql(plain_sql.build_statements()[name], data_dir)
        assert_same_rows(all_queries()[name](session, data_dir), expected)


@pytest.mark.parametrize(
    "name", ["probe_readings_aligned", "run_all_recipes", "stream_probe_ingest"]
)
def test_missing_parquet_column_fails_job_before_writing(spark, tmp_path, name):
    sources = awkward_study.tables()
    output_dir = tmp_path / "out"
    sources["vol_water_content"] = sources["vol_water_content"].drop_columns("vmc_70")
    awkward_study.write(sources, tmp_path)
    output_args = [] if name == "probe_readings_aligned" else [str(output_dir)]
    with pytest.raises(
        SourceError, match="vol_water_content lacks the columns .'vmc_70'"
    ):
        all_queries()[name](spark, str(tmp_path), *output_args)
    assert not output_dir.exists()


@pytest.mark.parametrize("mounted", [False, True])
def test_detects_column_missing_from_one_of_many_part_files(spark, tmp_path, mounted):
    table_dir = tmp_path / "trees.parquet"
    root = str(tmp_path)
    if mounted:
        hadoop_conf = spark._jsc.hadoopConfiguration()
        root = "viewfs://footers/tables"
        hadoop_conf.set("fs.viewfs.mounttable.footers.link./tables", tmp_path.as_uri())
    table_dir.mkdir()
    trees = pa.table({"tree_id": ["a"], "plot_id": ["1"]})
    for part_number in range(130):
        pq.write_table(trees, table_dir / f"part-{part_number:03}.parquet")
    Catalog.from_parquet(spark, root).require(["trees"])
    pq.write_table(trees.drop_columns("plot_id"), table_dir / "part-077.parquet")
    with pytest.raises(SourceError, match="trees lacks the columns .'plot_id'"):
        Catalog.from_parquet(spark, root).table("trees")


def test_accepts_partition_column_but_rejects_file_with_missing_column(
    spark, table, tmp_path
):
    trees_df = table(SCHEMAS["trees"], ("a", "1"))
    trees_df.write.partitionBy("plot_id").parquet(f"{tmp_path}/hive/trees.parquet")
    assert collect_sorted_rows(
        Catalog.from_parquet(spark, f"{tmp_path}/hive").table("trees")
    ) == [("a", "1")]
    for part_df in (trees_df, trees_df.drop("plot_id"), trees_df):
        part_df.write.parquet(f"{tmp_path}/drifting/trees.parquet", "append")
    with pytest.raises(SourceError, match="plot_id"):
        Catalog.from_parquet(spark, f"{tmp_path}/drifting").table("trees")


def test_error_identifies_missing_nested_field(spark, table, tmp_path):
    orchards_df = table(SCHEMAS["orchard"].replace("theta_r", "other"))
    orchards_df.write.parquet(f"{tmp_path}/orchard.parquet")
    with pytest.raises(SourceError, match="vg.theta_r"):
        Catalog.from_parquet(spark, str(tmp_path)).table("orchard")


@pytest.fixture
def sqlite_file(tmp_path):
    path = str(tmp_path / "study.sqlite")
    with closing(sqlite3.connect(path)) as connection:
        connection.executescript("""
            CREATE TABLE "odd ""name" (id INTEGER PRIMARY KEY, note TEXT, x NUMERIC);
            INSERT INTO "odd ""name" VALUES
                (-9223372036854775808, '', 1), (1, NULL, NULL), (2, ' é ', 2.5), (3, 'x', 0),
                (9223372036854775807, 'last', -1);
            CREATE TABLE trees (tree_id TEXT, plot_id INTEGER);
            CREATE TABLE soil_moisture (
                sensor_id INT, measurement_date DATE, measurement_year TEXT,
                soil_moisture REAL, soil_temp REAL
            );
            INSERT INTO soil_moisture VALUES (1, '2009-04-01 00:00:00', '2009', -30, NULL);
        """)
    return path


def test_reads_all_sqlite_rows_with_sparse_ids(spark, sqlite_file):
    assert collect_sorted_rows(
        SqliteDatabase(sqlite_file, rows_per_task=2).read(spark, 'odd "name')
    ) == [
        (-(2**63), "", 1),
        (1, None, None),
        (2, " é ", 2.5),
        (3, "x", 0),
        (2**63 - 1, "last", -1),
    ]


def test_sqlite_splits_respect_rows_per_task_for_clustered_ids(
    spark, sqlite_file, monkeypatch
):
    monkeypatch.setattr(shares, "WALKED_SHARES", 12)
    ids = [-(2**62), *range(3000), *range(10**12, 10**12 + 3 * 10**6, 1000), 2**62]
    with closing(sqlite3.connect(sqlite_file)) as connection, connection:
        connection.executemany("INSERT INTO trees (rowid) VALUES (?)", zip(ids))
    splits_df = SqliteDatabase(sqlite_file, rows_per_task=100).division(spark, "trees")
    ranges = [
        (*s.low, *(s.high or [2**63]))
        for s in shares.deserialize_splits([splits_df.toArrow()])
    ]
    sizes = [bisect_left(ids, high) - bisect_left(ids, low) for low, high in ranges]
    assert sum(sizes) == len(ids) and max(sizes) <= 100


def test_extracted_tables_are_readable_with_declared_types(
    spark, sqlite_file, tmp_path
):
    database = SqliteDatabase(sqlite_file)
    output_dir = str(tmp_path / "extract")
    catalog = extract_tables(spark, database, ["trees", "soil_moisture"], output_dir)
    assert catalog.table("trees").isEmpty()
    assert collect_sorted_rows(catalog.table("soil_moisture")) == [
        (1, date(2009, 4, 1), 2009, -30, None)
    ]


def test_missing_database_or_table_raises_source_error(spark, sqlite_file, tmp_path):
    missing_path = tmp_path / "absent.sqlite"
    with pytest.raises(SourceError, match="no SQLite database"):
        extract_tables(
            spark, SqliteDatabase(str(missing_path)), ["trees"], str(tmp_path / "a")
        )
    assert not missing_path.exists()
    with pytest.raises(SourceError, match="orchard"):
        extract_tables(
            spark, SqliteDatabase(sqlite_file), ["orchard"], str(tmp_path / "b")
        )


def test_partitioned_jdbc_read_returns_all_rows(spark, table):
    url = "jdbc:derby:memory:rootzone_tests"
    source_df = table(
        "ID bigint, X double", (None, 1), (-5, None), (0, 2), (7, 3), (10**12, 4)
    )
    source_df.write.jdbc(f"{url};create=true", "readings")
    database = JdbcDatabase(url, {"readings": "ID", "absent": "ID"}, readers=4)
    result_df = Catalog.from_database(spark, database).table("readings")
    assert (result_df.rdd.getNumPartitions(), collect_sorted_rows(result_df)) == (
        4,
        collect_sorted_rows(source_df),
    )
    with pytest.raises(SourceError, match="absent"):
        database.read(spark, "absent")


def test_sql_resolves_sources_by_name_and_leaves_no_temp_views(spark, awkward):
    text = (
        "WITH t AS (SELECT * FROM Trees) SELECT '{a;}', count(*) FROM t; -- all trees\n"
    )
    assert SqlQuery(text=text).run(awkward).first() == ("{a;}", 5)
    assert spark.catalog.listTables() == []


@pytest.mark.parametrize(
    "text", ["SELECT height FROM trees", "SELECT height FROM FROM trees("]
)
def test_invalid_sql_fails_fast(awkward, text):
    with pytest.raises(RecipeError, match="cannot run"):
        SqlQuery(text=text).run(awkward)


def test_sql_query_requires_file_or_text_and_prefers_file(awkward, tmp_path):
    file = tmp_path / "query.sql"
    with pytest.raises(SourceError, match="query.sql"):
        SqlQuery(file=str(file)).run(awkward)
    file.write_text("SELECT 'file'")
    assert SqlQuery(file=str(file), text="SELECT 'text'").run(awkward).first() == (
        "file",
    )
    with pytest.raises(RecipeError, match="file or a text"):
        SqlQuery()


@pytest.mark.parametrize(("keep_nan", "n_values"), [(False, 1), (True, 2)])
def test_sql_reads_nan_as_null_unless_keep_nan_is_set(spark, table, keep_nan, n_values):
    gauges_df = table("mm double", (1.0,), (float("nan"),), (None,))
    query = SqlQuery(text="SELECT count(mm) FROM gauges", keep_nan=keep_nan)
    assert query.run(Catalog.from_frames(spark, gauges=gauges_df)).first() == (
        n_values,
    )
