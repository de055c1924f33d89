"""Source lineage: how many records each source contributes to a daily orange dataset."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when, zeroifnull

from rootzone.columns import SPLIT, TRAIN, VAL
from rootzone.functions.times import parse_day
from rootzone.operators.cleaning import union_feeds
from rootzone.plans import oranges
from rootzone.sources.catalog import Catalog
from rootzone.sources.deliveries import IRRIGATION_FILES, PROBE_FILES
from rootzone.sources.quarantine import accepted
from rootzone.workspace import literal_table

LINEAGE_FINDING = "source_lineage"

_COUNT_COLUMNS = ("n_records", "n_train", "n_later")
_TREE_DAY_KEYS = ("tree_id", "date")

# Table name -> (unparsed time column, join keys for matching its records to the dataset).
_TABLES = {
    "vol_water_content": ("datetime", _TREE_DAY_KEYS),
    "trees": (None, ("tree_id",)),
    "daily_meteo": ("date", ("field_id", "date")),
    "tree_swp": ("date", (*_TREE_DAY_KEYS, "treatment")),
}


def source_lineage(
    catalog: Catalog, split_rows: DataFrame, probe_lines: DataFrame | None = None
) -> DataFrame:
    """Return record counts for each ``source`` table or delivered file, including empty ones.

    ``n_records`` counts table rows or accepted file lines. ``n_train`` and ``n_later`` count those
    matching a train or val row of ``split_rows``, respectively. ``split_rows`` must not be encoded
    yet. Duplicates are counted individually, and null or unparseable keys never match. Pass
    ``probe_lines`` to reuse probe files that have already been parsed.
    """

    def count_matches(
        records: DataFrame, source: Column, join_keys: Sequence[str]
    ) -> DataFrame:
        split_flags = split_rows.groupBy(*join_keys).agg(
            *(bool_or(col(SPLIT) == split).alias(split) for split in (TRAIN, VAL))
        )
        key_counts = records.groupBy(source.alias("source"), *join_keys).count()
        return key_counts.join(split_flags, list(join_keys), "left").select(
            "source",
            col("count").alias("n_records"),
            when(col(TRAIN), col("count")).alias("n_train"),
            when(col(VAL), col("count")).alias("n_later"),
        )

    def count_table_matches(
        name: str, time_column: str | None, join_keys: Sequence[str]
    ) -> DataFrame:
        date_columns = {"date": parse_day(col(time_column))} if time_column else {}
        return count_matches(
            catalog.table(name).withColumns(date_columns), lit(name), join_keys
        )

    file_name = col("file_name")
    valid_probe_lines = accepted(
        oranges.probe_lines(catalog) if probe_lines is None else probe_lines
    )
    deliveries = oranges.load_deliveries(catalog).filter(
        PROBE_FILES.covers() | IRRIGATION_FILES.covers()
    )
    source_counts = union_feeds(
        literal_table(catalog.spark, [(name,) for name in _TABLES], "source string"),
        deliveries.select(file_name.alias("source")),
        *(count_table_matches(name, *spec) for name, spec in _TABLES.items()),
        count_matches(oranges.align(valid_probe_lines), file_name, _TREE_DAY_KEYS),
        count_matches(
            accepted(oranges.irrigation_lines(catalog)),
            file_name,
            oranges.IRRIGATION_KEYS,
        ),
    )
    return source_counts.groupBy("source").agg(
        *(zeroifnull(F.sum(c)).alias(c) for c in _COUNT_COLUMNS)
    )
