"""Tests for loosely typed SQLite sources: type inference, views, keys, pushdown and snapshots."""

import json
import sqlite3
from collections import Counter
from contextlib import closing

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from rootzone.cli import main
from rootzone.errors import RecipeError, SourceError, StorageError
from rootzone.plans import oranges
from rootzone.sources.catalog import Catalog
from rootzone.sources.locations import Locations
from rootzone.sources.pushdown import EVERYTHING, NOTHING
from rootzone.sources.snapshots import Snapshot
from rootzone.sources.sql import SqlQuery
from rootzone.sources.sqlite import SqliteDatabase, shares
from rootzone.sources.sqlite.columns import CellType, StoredColumn
from tests.compare import assert_same_rows, collect_sorted_rows

# Synthetic readings with deliberate data quality issues.
STUDY_SQL = """
    CREATE TABLE vol_water_content (
        id INTEGER PRIMARY KEY, tree_id TEXT COLLATE NOCASE, datetime DATETIME,
        vmc_10 INTEGER, vmc_30 REAL, vmc_50 REAL, vmc_70 NUMERIC, battery REAL
    ) WITHOUT ROWID;
    INSERT INTO vol_water_content VALUES
        (-9000000000, '1_1_a', '2010-06-01 10:00', 3.7, 20, 21, 22, 3.5),
        (2, '1_1_A', '2010-06-01 11:00', -0.9, 20, 21, 22, ''),
        (3, '1_1_a', '2010-06-01 12:00', -1, 20, 21, 22, 'ERR'),
        (4, '', '2010', 5, NULL, 21, 22, NULL),
        (9000000000, NULL, '2010-06-02', 6, 20, 21, -1, 4);
    CREATE TABLE trees (tree_id TEXT PRIMARY KEY, plot_id INTEGER) WITHOUT ROWID;
    INSERT INTO trees VALUES ('1_1_a', 1), ('2_1_a', '2b');
    CREATE VIEW probe_plots AS
        SELECT r.*, plot_id FROM vol_water_content r LEFT JOIN trees t ON t.tree_id = r.tree_id;
    CREATE VIEW "by tree/day" AS
        SELECT tree_id, count(*) AS "n.rows" FROM vol_water_content GROUP BY 1;
"""


def create(path, script: str) -> str:
    with closing(sqlite3.connect(path)) as connection:
        connection.executescript(f"PRAGMA synchronous = OFF; {script}")
    return str(path)


@pytest.fixture(scope="module")
def study_file(tmp_path_factory):
    return create(tmp_path_factory.mktemp("sqlite") / "study [1].db", STUDY_SQL)


@pytest.fixture(scope="module")
def lenient(spark, study_file):
    return Catalog.from_database(
        spark, SqliteDatabase(study_file, rows_per_task=3, strict=False)
    )


@pytest.fixture
def fetched(monkeypatch):
    """Capture the DataFrames that fetch rows from the database."""
    fetched_dfs = []
    original_read = SqliteDatabase.read

    def spy_read(database, spark, table, schema=None, need=EVERYTHING):
        df = original_read(database, spark, table, schema, need)
        fetched_dfs.extend([] if need is NOTHING else [df])
        return df

    monkeypatch.setattr(SqliteDatabase, "read", spy_read)
    return fetched_dfs


@pytest.mark.parametrize(
    ("declared", "cells", "expected", "has_misfits"),
    [
        ("INTEGER", CellType.INTEGER | CellType.WIDE_INTEGER, pa.int64(), False),
        ("INTEGER", CellType.INTEGER | CellType.FRACTION, pa.float64(), False),
        ("INTEGER", CellType.WIDE_INTEGER | CellType.FRACTION, pa.string(), False),
        ("INTEGER", CellType.TEXT, pa.int64(), True),
        ("NUMERIC", CellType.INTEGER, pa.float64(), False),
        ("decimal(30)", CellType.WIDE_INTEGER, pa.int64(), False),
        ("REAL", CellType.WHOLE_REAL | CellType.TEXT, pa.float64(), True),
        ("REAL", CellType(0), pa.float64(), False),
        ("DATE", CellType.INTEGER | CellType.TEXT, pa.string(), False),
        ("TEXT", CellType.TEXT | CellType.BLOB, pa.string(), True),
        ("", CellType.INTEGER, pa.int64(), False),
        ("", CellType.WHOLE_REAL, pa.float64(), False),
        ("", CellType.BLOB, pa.binary(), False),
    ],
)
def test_infers_column_type_from_stored_values(declared, cells, expected, has_misfits):
    column = StoredColumn.of("x", declared, cells)
    assert (column.type, column.has_misfits) == (expected, has_misfits)


def test_mixed_numeric_types_keep_precision_across_files(spark, tmp_path):
    prefix = "CREATE TABLE t (fraction INTEGER, wide NUMERIC, mixed INTEGER); INSERT INTO t VALUES"
    create(
        tmp_path / "a.db",
        f"{prefix} (1, 1, 9007199254740993), (4611686018427387904, 2, 2)",
    )
    create(tmp_path / "b.db", f"{prefix} (3.7, 9007199254740993, 0.1 + 0.2)")
    rows = collect_sorted_rows(SqliteDatabase(f"{tmp_path}/*.db").read(spark, "t"))
    assert [row[:2] for row in rows] == [(1, 1), (3.7, 2**53 + 1), (2**62, 2)]
    assert [json.loads(row[2]) for row in rows] == [2**53 + 1, 0.1 + 0.2, 2]


def test_text_in_numeric_column_raises_if_strict_or_reads_as_null(
    spark, study_file, lenient
):
    strict = Locations([study_file]).open(spark)
    with pytest.raises(
        SourceError, match=r"vol_water_content .* such as '(ERR)?' in battery"
    ):
        strict.as_stored("vol_water_content")
    assert strict.table("vol_water_content").count() == 5
    assert collect_sorted_rows(strict.table("trees")) == [
        ("1_1_a", "1"),
        ("2_1_a", "2b"),
    ]
    assert collect_sorted_rows(
        lenient.as_stored("vol_water_content"), "vmc_10", "battery"
    ) == [
        (-1, None),
        (-0.9, None),
        (3.7, 3.5),
        (5, None),
        (6, 4),
    ]


def test_fraction_in_integer_column_raises_instead_of_truncating(spark, tmp_path):
    script = "CREATE TABLE field_sensor AS SELECT 1 AS sensor_id, 2 AS plot_id, 30.5 AS depth_cm"
    with pytest.raises(SourceError, match="'30.5' in depth_cm"):
        Locations([create(tmp_path / "pears.db", script)]).open(spark).table(
            "field_sensor"
        )


VIEW_DDL_PREFIX = "CREATE TABLE u (a, b, c); CREATE VIEW t AS"
CELL_STRATEGY = st.one_of(
    st.integers(-(2**63), 2**63 - 1),
    st.integers(0, 30),
    st.floats(allow_nan=False),
    st.text("aAb é🌳\0", max_size=4),
    st.binary(max_size=3),
)


@pytest.mark.parametrize(
    ("definition", "key"),
    [
        ("CREATE TABLE t (a, b, rowid)", "_rowid_"),
        (
            "CREATE TABLE t (a COLLATE NOCASE, b, c, PRIMARY KEY (b, a)) WITHOUT ROWID",
            "`b` `a`",
        ),
        ("CREATE TABLE t (a TEXT PRIMARY KEY DESC, b, c) WITHOUT ROWID", "`a`"),
        (f"{VIEW_DDL_PREFIX} SELECT * FROM u; CREATE INDEX i ON u (c)", "`c`"),
        (f"{VIEW_DDL_PREFIX} SELECT * FROM u UNION ALL SELECT * FROM u", None),
    ],
)
@settings(deadline=None, max_examples=30)
@given(
    rows=st.lists(
        st.tuples(CELL_STRATEGY, CELL_STRATEGY, st.none() | CELL_STRATEGY), max_size=60
    )
)
def test_input_splits_cover_each_row_exactly_once(
    tmp_path_factory, definition, key, rows
):
    db_path = create(tmp_path_factory.mktemp("shares") / "one.db", definition)
    with closing(
        sqlite3.connect(db_path)
    ) as connection, pytest.MonkeyPatch.context() as patch:
        patch.setattr(shares, "WALKED_SHARES", 1)
        patch.setattr(shares, "GUESSES", 5)
        with connection:
            base_table = definition.split()[2]
            connection.executemany(
                f"INSERT OR IGNORE INTO {base_table} VALUES (?, ?, ?)", rows
            )
        pending_splits = [shares.InputSplit(db_path, shares.stamp(db_path), "t")]
        final_splits = []
        while pending_splits:
            for split, needs_subdivision in shares.subdivide_split(
                pending_splits.pop(), 3
            ):
                (pending_splits if needs_subdivision else final_splits).append(split)
        partitions = [
            connection.execute(*split.select("*")).fetchall() for split in final_splits
        ]
        assert Counter(sum(partitions, [])) == Counter(
            connection.execute("SELECT * FROM t")
        )
    assert {" ".join(split.key) for split in final_splits if split.low} <= {key}
    assert base_table == "u" or all(len(partition) <= 3 for partition in partitions)


def test_reads_views_and_without_rowid_tables_in_multiple_partitions(lenient):
    for name in ("vol_water_content", "probe_plots"):
        df = lenient.as_stored(name)
        assert (df.rdd.getNumPartitions(), df.count(), df.distinct().count()) == (
            2,
            5,
            5,
        )


def test_sentinel_filter_is_pushed_down(spark, study_file, fetched):
    readings_df = oranges.load_database_readings(Locations([study_file]).open(spark))
    assert collect_sorted_rows(readings_df, "row_no", "vmc_10") == [
        (-9 * 10**9, 3.7),
        (2, -0.9),
    ]
    assert [collect_sorted_rows(df, "id", "battery") for df in fetched] == [
        [(-9 * 10**9, None), (2, None)]
    ]


def test_view_query_pushes_down_predicates_and_prunes_columns(
    spark, study_file, fetched
):
    query = SqlQuery(
        text="SELECT vmc_10 FROM probe_plots WHERE tree_id = '1_1_a' AND vmc_10 > 0"
    )
    assert collect_sorted_rows(query.run(Locations([study_file]).open(spark))) == [
        (3.7,)
    ]
    assert [collect_sorted_rows(df) for df in fetched] == [
        [(None, "1_1_a", None, 3.7, *[None] * 5)]
    ]


@pytest.mark.parametrize(
    "text",
    [
        "SELECT * FROM t WHERE battery IS NULL",
        "SELECT id FROM t WHERE NOT (battery > 3.6) OR tree_id <> '1_1_a'",
        "SELECT id FROM t WHERE datetime < '2011' AND tree_id < '1_1_a'",
        "SELECT id FROM t WHERE tree_id NOT LIKE '%a' AND id NOT IN (4, 7)",
        "SELECT id FROM t WHERE tree_id NOT LIKE '%a%' AND vmc_10 < double('nan')",
        "SELECT id FROM t WHERE id = 2 UNION ALL SELECT vmc_10 FROM t WHERE tree_id <=> NULL",
        "SELECT count(*), (SELECT max(vmc_10) FROM t WHERE id < (SELECT max(id) FROM t)) FROM t",
        "SELECT id FROM t a ANTI JOIN t b ON a.id = b.id + 1 AND b.vmc_10 = -1",
    ],
)
def test_pushdown_preserves_query_results(spark, lenient, text):
    query = SqlQuery(text=f"WITH t AS (SELECT * FROM vol_water_content) {text}")
    baseline = Catalog.from_frames(
        spark, vol_water_content=lenient.as_stored("vol_water_content")
    )
    expected = query.run(baseline).toArrow()
    assert expected.num_rows
    assert_same_rows(query.run(lenient), expected)


def test_error_names_missing_view_column_or_key(spark, study_file, lenient):
    with pytest.raises(RecipeError, match="probe_fields"):
        SqlQuery(text="SELECT * FROM probe_fields").run(lenient)
    with pytest.raises(RecipeError, match="vmc_90"):
        SqlQuery(text="SELECT vmc_90 FROM probe_plots").run(lenient)
    with pytest.raises(SourceError, match="no key column number"):
        SqliteDatabase(study_file, keys={"trees": "number"}).read(spark, "trees")


def test_shared_table_has_no_duplicates_and_rejects_modified_or_mismatched_files(
    spark, tmp_path
):
    for year in ("2009", "2010"):
        create(
            tmp_path / f"{year}.db",
            "CREATE TABLE trees AS SELECT 'a' tree_id, '1' plot_id",
        )
    database = SqliteDatabase(f"{tmp_path}/*.db", shared=["trees"])
    trees_df = database.read(spark, "trees")
    assert collect_sorted_rows(trees_df) == [("a", "1")]
    create(tmp_path / "2010.db", "ALTER TABLE trees RENAME plot_id TO plot")
    with pytest.raises(
        PythonException, match="2010.db changed while it was being read"
    ):
        collect_sorted_rows(trees_df)
    with pytest.raises(SourceError, match="2010.db: it differs .*plot_id"):
        database.read(spark, "trees")


@pytest.mark.whole_job
def test_snapshot_quarantines_type_mismatches_and_is_queryable(
    spark, study_file, tmp_path
):
    assert main(["snapshot", study_file, f"--output={tmp_path}/copy"]) == 0
    snapshot = Snapshot(spark, f"{tmp_path}/copy")
    assert snapshot.tables() == [
        "by tree/day",
        "probe_plots",
        "trees",
        "vol_water_content",
    ]
    summary = {row[:2]: row[2:] for row in snapshot.summary().collect()}
    assert summary["vol_water_content", "battery"] == (5, 3, 2, 7.5)
    assert summary["vol_water_content", "vmc_10"] == (5, 0, 0, pytest.approx(12.8))
    assert summary["vol_water_content", "tree_id"] == (5, 1, 0, None)
    assert summary["by tree/day", "n.rows"] == (3, 0, 0, 5)
    assert collect_sorted_rows(snapshot.quarantine().filter("source = 'trees'")) == [
        ("trees", "plot_id", "2b", '{"tree_id":"2_1_a","plot_id":null}')
    ]
    (tmp_path / "query.sql").write_text(
        "SELECT battery FROM probe_plots WHERE plot_id = 1"
    )
    cli_args = [f"--database={tmp_path}/copy", f"--save={tmp_path}/result"]
    assert main(["sql", f"{tmp_path}/query.sql", *cli_args]) == 0
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/result")) == [
        (None,),
        (3.5,),
    ]


@pytest.mark.whole_job
def test_failed_publish_preserves_last_committed_snapshot(spark, tmp_path, monkeypatch):
    db_path = create(tmp_path / "a.db", "CREATE TABLE t AS SELECT 1 x")
    output_dir = f"{tmp_path}/copy"
    Snapshot(spark, output_dir).publish(SqliteDatabase(db_path))
    create(db_path, "UPDATE t SET x = 2")

    def modify_database(*_) -> int:
        create(db_path, "UPDATE t SET x = 3")
        return 1

    def publish_conflicting_snapshot(*_) -> int:
        monkeypatch.undo()
        Snapshot(spark, output_dir).publish(SqliteDatabase(db_path))
        return 1

    for count_stub, error_type, message, expected_value in (
        (lambda *_: 2, SourceError, "has 2 rows in t, but the copy 1", 1),
        (modify_database, SourceError, "changed while it was being copied", 1),
        (publish_conflicting_snapshot, StorageError, "Another run has replaced", 3),
    ):
        monkeypatch.setattr(SqliteDatabase, "count", count_stub)
        with pytest.raises(error_type, match=message):
            Snapshot(spark, output_dir).publish(SqliteDatabase(db_path))
        assert collect_sorted_rows(Snapshot(spark, output_dir).table("t")) == [
            (expected_value,)
        ]


@pytest.mark.parametrize(
    "key", ["n", "n * 1000003", "n / 7.0", "iif(n = 1, -9000000000, n)"]
)
@pytest.mark.parametrize("n_rows", [7_000, 10_000, 100_000])
def test_large_file_is_not_over_partitioned(tmp_path, key, n_rows):
    cte = f"WITH s (n) AS (SELECT 1 UNION ALL SELECT n + 1 FROM s WHERE n < {n_rows})"
    ddl = "CREATE TABLE t (k PRIMARY KEY) WITHOUT ROWID"
    db_path = create(
        tmp_path / "large.db", f"{ddl}; {cte} INSERT INTO t SELECT {key} FROM s"
    )
    pending_splits, sizes = [shares.InputSplit(db_path, shares.stamp(db_path), "t")], []
    with shares.connect(db_path) as connection:
        for _ in range(3):
            splits = [
                child
                for split in pending_splits
                for child in shares.subdivide_split(split, 100)
            ]
            pending_splits = [
                split for split, needs_subdivision in splits if needs_subdivision
            ]
            queries = (
                split.select("count(*)")
                for split, needs_subdivision in splits
                if not needs_subdivision
            )
            sizes += [connection.execute(*query).fetchone()[0] for query in queries]
    assert not pending_splits and sum(sizes) == n_rows and max(sizes) == 100
    assert len(sizes) <= 1.1 * n_rows / 100
