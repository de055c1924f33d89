"""Dictionary encoding of categorical columns as integers.

A *dictionary* is a table of ``column_name``, ``category`` and ``code``. The series id is encoded
too, so a dictionary grows with the data: it stays distributed and is never collected.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnull,
    lit,
    octet_length,
    struct,
)

from rootzone.operators.ordering import number_rows, position
from rootzone.operators.skew import get_max_task_rows
from rootzone.workspace import literal_table, materialize, materialize_with_metrics

DICTIONARY_SCHEMA = "column_name string, category string, code bigint"

# A column's entries are broadcast only if their estimated size is below this threshold.
BROADCAST_BYTES = 32 * 2**20
_ENTRY_OVERHEAD_BYTES = 64
_TIME_TYPES = ("date", "timestamp_ntz")


def fit_dictionary(
    df: DataFrame, columns: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Assign zero-based codes to each column's values, by first appearance in ascending ``order``.

    Null is treated as a category. Only the distinct values are ranked, never the input rows.
    """
    if not columns:
        return literal_table(df.sparkSession, [], DICTIONARY_SCHEMA)
    *leading_cols, last_col = order
    if (
        last_col not in (*columns, *leading_cols)
        and dict(df.dtypes)[last_col] in _TIME_TYPES
    ):
        # min(struct) forces a sort aggregate, so hash-aggregate to the earliest times first.
        group_cols = [
            *dict.fromkeys([*columns, *leading_cols]),
            isnull(last_col).alias("_untimed"),
        ]
        df = df.groupBy(group_cols).agg(F.min(last_col).alias(last_col))
    combinations = df.groupBy(*columns).agg(F.min(struct(*order)).alias("first_seen"))
    categories = (
        combinations.withColumns({name: col(name).cast("string") for name in columns})
        .unpivot("first_seen", list(columns), "column_name", "category")
        .groupBy("column_name", "category")
        .agg(F.min("first_seen").alias("first_seen"))
    )
    categories, metrics = materialize_with_metrics(categories, count=count("*"))
    partition_cols = ["column_name"]
    order_cols = ["first_seen", "category"]
    if metrics["count"] > get_max_task_rows(df.sparkSession):
        dictionary = number_rows(categories, partition_cols, order_cols, "code")
    else:
        dictionary = categories.withColumn("code", position(partition_cols, order_cols))
    return materialize(dictionary.drop("first_seen"))


def encode(df: DataFrame, dictionary: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace categories with their codes. Values missing from the dictionary become null."""
    string_df = df.withColumns({name: col(name).cast("string") for name in columns})
    return _map_with_dictionary(string_df, dictionary, columns, "category", "code")


def decode(df: DataFrame, dictionary: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace codes with their categories."""
    return _map_with_dictionary(df, dictionary, columns, "code", "category")


def _map_with_dictionary(
    df: DataFrame,
    dictionary: DataFrame,
    columns: Sequence[str],
    source: str,
    target: str,
) -> DataFrame:
    broadcastable_cols = _get_broadcastable_columns(dictionary)
    for name in columns:
        lookup_df = dictionary.filter(col("column_name") == name).select(
            col(source).alias("_from"), col(target).alias("_to")
        )
        lookup_df = broadcast(lookup_df) if name in broadcastable_cols else lookup_df
        # Only plain equality can reuse the series partitioning produced by the time index.
        value, lookup_key = col(name), col("_from")
        join_condition = (
            value.eqNullSafe(lookup_key)
            if df.schema[name].nullable
            else value == lookup_key
        )
        df = (
            df.join(lookup_df, join_condition, "left")
            .withColumn(name, col("_to"))
            .drop("_from", "_to")
        )
    return df


def _get_broadcastable_columns(dictionary: DataFrame) -> set[str]:
    """Return the columns whose dictionary entries are small enough to broadcast.

    Spark only knows the size of the whole dictionary. Without a hint, it would use a shuffle join
    even for low-cardinality columns once the series ids made the dictionary large.
    """
    estimated_bytes = F.sum(
        coalesce(octet_length("category"), lit(0)) + _ENTRY_OVERHEAD_BYTES
    )
    column_sizes = dictionary.groupBy("column_name").agg(estimated_bytes).collect()
    return {name for name, n_bytes in column_sizes if n_bytes < BROADCAST_BYTES}
