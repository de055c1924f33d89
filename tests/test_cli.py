"""Tests for the command-line interface."""

import sqlite3
from contextlib import closing
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import monotonically_increasing_id

from rootzone.cli import main
from rootzone.plans.recipes import load_recipe
from rootzone.queries import plain_sql
from rootzone.sources.datasets import StoredDataset
from rootzone.sources.schemas import SCHEMAS
from tests import awkward_study
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql

EXAMPLES = Path(__file__).parents[1] / "examples"


@pytest.mark.whole_job
def test_builds_dataset_from_sqlite_and_csv_files(spark, awkward_dir, tmp_path, capsys):
    sources = awkward_study.tables()
    name = "fusion_daily_dataset"
    db_path = tmp_path / "oranges.db"
    csv_dir = tmp_path / "drop"
    output_dir = tmp_path / "out"
    with closing(sqlite3.connect(db_path)) as connection:
        for table in ("vol_water_content", "trees", "daily_meteo", "tree_swp"):
            sources[table].to_pandas().to_sql(table, connection, index=False)
    for file in sources["csv_files"].to_pylist():
        (csv_dir / file["file_name"]).parent.mkdir(parents=True, exist_ok=True)
        (csv_dir / file["file_name"]).write_bytes(file["content"].encode())

    args = [f"--sqlite={db_path}", f"--output={output_dir}"]
    args += [
        f"--probe-csv={csv_dir}/probes",
        f"--irrigation-csv={csv_dir}/irrigation/all.csv",
    ]
    assert main(["build", name, "--loader=fusion", *args]) == 0
    assert f"|{name}|train|" in capsys.readouterr().out
    dataset = StoredDataset(spark, str(output_dir / name))
    assert_same_rows(
        dataset.rows(), run_sql(plain_sql.build_statements()[name], awkward_dir)
    )


@pytest.mark.whole_job
def test_example_recipe_reads_normalized_tables(spark, awkward_dir, tmp_path):
    station_sql = "SELECT station_id AS sensor_id, measurement_date, amount AS {} FROM station_daily"
    log_sql = (
        "SELECT plot_id, logged_at AS {}, amount AS {} FROM plot_log WHERE kind = '{}'"
    )
    table_queries = {
        "soil_moisture": "FROM soil_moisture",
        "field_sensor": "FROM field_sensor",
        "plot": "SELECT plot_id, orchard_id FROM plot",
        "treatment": "SELECT plot_id, unnest(treatments, recursive := true) FROM plot",
        "orchard": "SELECT * EXCLUDE (station_ids, vg) FROM orchard",
        "weather_sensor": "SELECT DISTINCT station_id AS sensor_id FROM station_daily",
        "weather_sensor_alloc": "SELECT orchard_id, unnest(station_ids) AS sensor_id FROM orchard",
        "ETo": station_sql.format("ETo") + " WHERE kind = 'eto'",
        "precipitation_daily": station_sql.format("precip_daily")
        + " WHERE kind = 'precip'",
        "irrigation_intervention": log_sql.format(
            "irrigation_date", "irrigation_amount", "irrigation"
        ),
        "swp": log_sql.format("measurement_date", "swp_mpa", "swp"),
    }
    with closing(sqlite3.connect(tmp_path / "pears.db")) as connection:
        for table, query in table_queries.items():
            run_sql(query, awkward_dir).to_pandas().to_sql(
                table, connection, index=False
            )

    recipe = EXAMPLES / "pears_from_database.toml"
    name = "depth_profile_dataset"
    args = [f"--sqlite={tmp_path}/pears.db", f"--output={tmp_path}/out"]
    assert main(["build", str(recipe), *args]) == 0
    dataset = StoredDataset(spark, f"{tmp_path}/out/{name}")
    assert_same_rows(
        dataset.rows(), run_sql(plain_sql.build_statements()[name], awkward_dir)
    )


@pytest.mark.whole_job
def test_jdbc_url_overrides_recipe_path_and_is_not_persisted(spark, table, tmp_path):
    # Dummy password; the in-process database accepts any value.
    jdbc_url = "jdbc:derby:memory:oranges;create=true;password=made-up"
    days = [(1, "2010-07-01"), (2, "2010-07-02"), (3, "2010-07-09"), (-1, "2010-07-01")]
    rows = {
        "vol_water_content": [(n, "1_1_5", day, n, n, n, n) for n, day in days],
        "trees": [("1_1_5", "1"), ("unprobed", "1")],
        "daily_meteo": [("never", "5", 1, 1, 1)],
        "tree_swp": [(day, "1_1_5", -1, "3") for _, day in days[:2]],
    }
    for name in rows:
        df = table(SCHEMAS[name], *rows[name]).withColumn(
            "N", monotonically_increasing_id()
        )
        df.write.jdbc(jdbc_url, name)
    irrigation_csv = (
        "date,plot_id,field_id,treatment\n2010-07-02,1,5,3\n2010-07-02,1,5,1\nnever"
    )
    (tmp_path / "water.csv").write_text(irrigation_csv)
    (tmp_path / "empty.csv").touch()
    (tmp_path / "unlisted.csv").write_text("tree_id,datetime\n1_1_5,2010-07-01")
    (tmp_path / "own.toml").write_text(f"""
        extends = "{EXAMPLES / "oranges_with_lineage.toml"}"
        locations.databases = ["absent.db"]
        locations.probe_csv = ["empty.csv"]
        locations.irrigation_csv = ["water.csv"]
    """)

    command = ["build", f"{tmp_path}/own.toml", f"--output={tmp_path}/out"]
    assert main(command) == 1 and not (tmp_path / "out").exists()
    assert (
        main(
            [*command, f"--database={jdbc_url}", *(f"--key={name}=N" for name in rows)]
        )
        == 0
    )
    dataset = StoredDataset(spark, f"{tmp_path}/out/fusion_daily_dataset")
    assert collect_sorted_rows(dataset.finding("source_lineage")) == [
        ("daily_meteo", 1, 0, 0),
        ("irrigation/water.csv", 2, 0, 1),
        ("probes/empty.csv", 0, 0, 0),
        ("tree_swp", 2, 1, 1),
        ("trees", 2, 1, 1),
        ("vol_water_content", 3, 1, 1),
    ]
    assert not any(
        "made-up" in file.read_text() for file in tmp_path.glob("out/**/*.json")
    )
    saved = load_recipe(f"{dataset.location()}/recipe.json")
    assert saved == replace(
        load_recipe(f"{tmp_path}/own.toml"), locations=saved.locations
    )


def test_saves_query_result(spark, awkward_dir, tmp_path):
    path = tmp_path / "report"
    assert (
        main(
            ["query", "probe_loss_report", f"--tables={awkward_dir}", f"--save={path}"]
        )
        == 0
    )
    assert "n_sentinel" in spark.read.parquet(str(path)).columns


def test_lists_recipes_and_queries(capsys):
    assert main(["list"]) == 0
    listing = capsys.readouterr().out
    assert (
        "\n  pooled_vwc_dataset\n" in listing
        and "\n  stream_probe_bins: Four-hour" in listing
    )


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["build", "no_such_recipe", "--output=out"], "neither a file nor"),
        (["build", "pooled_dataset", "--output=out"], "at least one of --tables"),
        (["query", "no_such_query", "--tables=in"], "Unknown query"),
        (["query", "dry_spells", "--tables=in", "--output=out"], "use --save"),
    ],
)
def test_invalid_arguments_print_error_and_exit_nonzero(
    spark, capsys, arguments, message
):
    assert main(arguments) == 1
    assert message in capsys.readouterr().err
