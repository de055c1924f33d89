"""Extract database tables to Parquet so that downstream jobs put no load on the database."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from rootzone.sources.catalog import Catalog
from rootzone.sources.database import Database
from rootzone.sources.outputs import OutputFolder


def extract_tables(
    spark: SparkSession, database: Database, tables: Sequence[str], output_dir: str
) -> Catalog:
    """Copy each table with its declared schema using parallel reads, and return the new catalog."""
    source = Catalog.from_database(spark, database)
    output = OutputFolder(spark, output_dir)
    source.require(tables)
    with output.replacing() as writer:
        for table in tables:
            writer.parquet(f"{table}.parquet", source.table(table))
    return Catalog.from_parquet(spark, output.location())
