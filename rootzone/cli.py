"""CLI to build and export datasets, snapshot databases, run queries and list what is available."""

import argparse
import inspect
import logging
import posixpath
import sys
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from rootzone.errors import RecipeError, RootzoneError, SourceError
from rootzone.plans.recipes import LOADERS, load_recipe, list_builtin_recipes
from rootzone.plans.runner import run_recipes, summarize
from rootzone.queries.index import all_queries
from rootzone.session import get_spark
from rootzone.sources.catalog import Catalog
from rootzone.sources.datasets import StoredDataset
from rootzone.sources.exports import export_dataset, export_paths
from rootzone.sources.locations import Locations
from rootzone.sources.snapshots import Snapshot
from rootzone.sources.sql import SqlQuery
from rootzone.sources.sqlite import SqliteDatabase
from rootzone.streaming.job import TriggerConfig

_SHARED_TABLE_HELP = "table of which several SQLite files hold the same rows"


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rootzone").setLevel(logging.INFO)
    try:
        args.command(args)
    except RootzoneError as error:
        print(f"rootzone: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rootzone", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    build = subparsers.add_parser("build", help="build datasets from recipes")
    build.add_argument(
        "recipes", nargs="+", help="names of shipped recipes, or recipe files"
    )
    build.add_argument(
        "--output", required=True, help="folder that receives the datasets"
    )
    build.add_argument(
        "--database",
        "--tables",
        "--sqlite",
        action="append",
        help="folder of <table>.parquet sources, SQLite file or jdbc: address",
    )
    build.add_argument(
        "--key", action="append", help="<table>=<integer column> behind an address"
    )
    build.add_argument(
        "--probe-csv", action="append", help="probe file, folder or pattern"
    )
    build.add_argument(
        "--irrigation-csv", action="append", help="irrigation file or folder"
    )
    build.add_argument("--shared", action="append", help=_SHARED_TABLE_HELP)
    build.add_argument(
        "--null-misfits",
        action="store_true",
        help="read text in numeric SQLite columns as null",
    )
    build.add_argument(
        "--quoted-line-breaks",
        action="store_true",
        help="let quoted CSV cells span lines",
    )
    build.add_argument(
        "--loader", choices=sorted(LOADERS), help="loader that the recipes must use"
    )
    build.add_argument(
        "--afresh", action="store_true", help="keep nothing of a run that stopped"
    )
    build.set_defaults(command=_run_build)

    snapshot = subparsers.add_parser(
        "snapshot", help="copy a SQLite database to Parquet tables"
    )
    snapshot.add_argument("database", help="SQLite file, or a pattern for several")
    snapshot.add_argument(
        "--output", required=True, help="folder that receives the snapshot"
    )
    snapshot.add_argument("--shared", action="append", help=_SHARED_TABLE_HELP)
    snapshot.set_defaults(command=_run_snapshot)

    sql = subparsers.add_parser(
        "sql", help="run a SQL file over the tables and views of a database"
    )
    sql.add_argument("file", help="file with one Spark SQL query")
    sql.add_argument(
        "--database", action="append", required=True, help="folder or SQLite file"
    )
    sql.add_argument(
        "--save", help="new folder for the result as Parquet, instead of a preview"
    )
    sql.set_defaults(command=_run_sql)

    export = subparsers.add_parser("export", help="publish a dataset under fixed paths")
    export.add_argument("dataset", help="folder of a stored dataset")
    export.add_argument(
        "--output", required=True, help="folder that receives the files"
    )
    export.add_argument(
        "--name", help="name in the paths; by default that of the dataset's folder"
    )
    export.set_defaults(command=_export)

    query = subparsers.add_parser(
        "query", help="run a report, an ingest job or a stream"
    )
    query.add_argument("name", help="one of the names that the list command prints")
    query.add_argument(
        "--tables", required=True, help="folder of <table>.parquet sources"
    )
    query.add_argument(
        "--output", help="folder in which a job keeps its tables and progress"
    )
    query.add_argument(
        "--every", help='keep a stream running, at an interval such as "5 minutes"'
    )
    query.add_argument(
        "--dataset", help="stored dataset whose saved state the query uses"
    )
    query.add_argument("--model", help="saved model that the query scores with")
    query.add_argument(
        "--save", help="new folder for the result as Parquet, instead of a preview"
    )
    query.set_defaults(command=_query)

    subparsers.add_parser("list", help="list the recipes and queries").set_defaults(
        command=_run_list
    )
    return parser


def _run_build(args: argparse.Namespace) -> None:
    overrides = Locations(
        databases=args.database or (),
        keys=dict(key.partition("=")[::2] for key in args.key or ()),
        probe_csv=args.probe_csv or (),
        irrigation_csv=args.irrigation_csv or (),
        shared_tables=args.shared or (),
        null_misfits=args.null_misfits,
        quoted_line_breaks=args.quoted_line_breaks,
    )
    recipes = [load_recipe(source, args.loader) for source in args.recipes]
    recipes = [
        replace(r, locations=r.locations.overridden_by(overrides)) for r in recipes
    ]
    if recipes_without_db := [
        recipe.name for recipe in recipes if not recipe.locations.databases
    ]:
        raise SourceError(
            f"{recipes_without_db} name no database: give at least one of --tables, --database"
        )
    datasets = run_recipes(
        Catalog.from_frames(get_spark()), recipes, args.output, not args.afresh
    )
    summarize(recipes, datasets).show(3 * len(recipes), truncate=False)


def _run_snapshot(args: argparse.Namespace) -> None:
    snapshot = Snapshot(get_spark(), args.output)
    snapshot.publish(SqliteDatabase(args.database, shared=args.shared or ()))
    summary = snapshot.summary().orderBy("source")
    summary.show(
        sum(len(snapshot.table(name).columns) for name in snapshot.tables()), False
    )


def _run_sql(args: argparse.Namespace) -> None:
    _write_or_show(
        SqlQuery(args.file).run(Locations(args.database).open(get_spark())), args.save
    )


def _export(args: argparse.Namespace) -> None:
    dataset = StoredDataset(get_spark(), args.dataset)
    name = args.name or posixpath.basename(dataset.path)
    export_dataset(dataset, name, args.output)
    for part, path in export_paths(name).items():
        print(f"{part}\t{posixpath.join(args.output, path)}")


def _query(args: argparse.Namespace) -> None:
    query = all_queries().get(args.name)
    if query is None:
        raise RecipeError(f"Unknown query {args.name}; see the list command")
    cli_options = {
        "output_dir": args.output,
        "dataset_dir": args.dataset,
        "model_dir": args.model,
        "pace": args.every and TriggerConfig(interval=args.every),
    }
    options = {name: value for name, value in cli_options.items() if value}
    if unsupported := sorted(
        options.keys() - inspect.signature(query).parameters.keys()
    ):
        raise RecipeError(
            f"{args.name} takes no {unsupported}; to keep its result, use --save"
        )
    _write_or_show(query(get_spark(), args.tables, **options), args.save)


def _write_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show()


def _run_list(_: argparse.Namespace) -> None:
    print("Recipes:", *list_builtin_recipes(), sep="\n  ")
    print("Queries:")
    for name, query in sorted(all_queries().items()):
        print(f"  {name}: {inspect.getdoc(query).splitlines()[0]}")
