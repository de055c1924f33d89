"""Skew-aware joins for covariates, events and labels that may have duplicate join keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from rootzone.operators.cleaning import union_feeds
from rootzone.operators.skew import (
    GROUP_ROWS,
    find_skewed_groups,
    compute_group_sizes,
    get_top_skewed_groups,
    is_broadcastable,
    join_null_safe,
    repartition_for_fanout,
    get_shuffle_partitions,
    get_max_task_rows,
)
from rootzone.workspace import compute_aggregates, materialize, materialize_with_metrics

N_ROWS = "n_rows"
SALTS_PER_TASK = 16

JoinStrategy = Callable[[DataFrame, DataFrame, Sequence[str], str], DataFrame]


def attach_all(
    df: DataFrame, records: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a left or inner equi-join with one row per match, without aggregating or deduplicating.

    Spark handles skew on the left side of a join automatically, but not on the right side of a
    left join, so keys that are skewed in ``records`` are salted here.
    """
    keys = list(keys)
    records = records.dropna(subset=keys)
    skewed_keys = find_skewed_groups(records, keys)
    if skewed_keys is None:
        return df.join(records, keys, how)
    unskewed_df = df.join(skewed_keys, keys, "left_anti").join(
        records.join(skewed_keys, keys, "left_anti"), keys, how
    )
    return unskewed_df.unionByName(_salted_join(df, records, skewed_keys, keys))


def materialize_for_join(records: DataFrame) -> tuple[DataFrame, JoinStrategy]:
    """Materialize ``records`` and choose a join strategy: a plain join if too small to be skewed."""
    materialized_df, metrics = materialize_with_metrics(records, count=count("*"))
    fits_in_task = metrics["count"] <= get_max_task_rows(records.sparkSession)
    return materialized_df, _plain_join if fits_in_task else attach_all


def choose_join_strategy(
    *keyed_records: tuple[DataFrame, Sequence[str]]
) -> JoinStrategy:
    """Choose a plain join if no table is skewed on its keys. Checks all tables in one action."""
    group_sizes = union_feeds(
        *(
            compute_group_sizes(records.dropna(subset=list(keys)), keys).select(
                GROUP_ROWS
            )
            for records, keys in keyed_records
        )
    )
    max_group_rows = (
        compute_aggregates(group_sizes, rows=F.max(GROUP_ROWS))["rows"] or 0
    )
    return (
        _plain_join
        if max_group_rows <= get_max_task_rows(group_sizes.sparkSession)
        else attach_all
    )


def _plain_join(
    df: DataFrame, records: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    return df.join(records, list(keys), how)


def _salted_join(
    df: DataFrame, records: DataFrame, skewed_keys: DataFrame, keys: list[str]
) -> DataFrame:
    """Inner-join the rows with skewed keys, salting both sides to spread the work across tasks.

    For each key, ``records`` is split by ``_salt`` and ``df`` by ``_slice``, and each side is
    replicated across the other's buckets. Slice assignments are materialized before use, so a task
    retry cannot change them.
    """
    spark = df.sparkSession
    salt_counts = skewed_keys.select(
        *keys, ceil(col(GROUP_ROWS) / get_max_task_rows(spark)).alias("_salts")
    )
    n_slices = lit(get_shuffle_partitions(spark))
    slice_id = pmod(xxhash64(monotonically_increasing_id()), n_slices)
    sliced_df = materialize(df.join(salt_counts, keys).withColumn("_slice", slice_id))
    salted_df = sliced_df.withColumn(
        "_salt", explode(sequence(lit(0), col("_salts") - 1))
    )
    salted_records = _salt_records(records.join(salt_counts, keys)).join(
        sliced_df.select(*keys, "_slice").distinct(), keys
    )
    salted_keys = [*keys, "_salt", "_slice"]
    return (
        repartition_for_fanout(salted_df, *salted_keys)
        .join(repartition_for_fanout(salted_records, *salted_keys), salted_keys)
        .withColumn("_copy", explode(array_repeat(lit(True), "_copies")))
        .drop("_salts", "_salt", "_slice", "_copies", "_copy")
    )


def _salt_records(records: DataFrame) -> DataFrame:
    """Add a ``_salt`` in ``[0, _salts)``. Each output row represents ``_copies`` identical records.

    The salt must be derived from row content to be deterministic across retries. Duplicates are
    therefore counted and split into numbered batches, which are exploded again after the join.
    """
    batch_size = lit(get_max_task_rows(records.sparkSession))
    copies = col("_copies")
    return (
        records.groupBy(records.columns)
        .agg(count("*").alias("_copies"))
        .withColumn("_start", explode(sequence(lit(0), copies - 1, batch_size)))
        .withColumn("_copies", least(copies - col("_start"), batch_size).cast("int"))
        .withColumn("_salt", pmod(xxhash64(*records.columns, "_start"), "_salts"))
        .drop("_salts", "_start")
    )


def left_join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], hot_keys: DataFrame | None
) -> DataFrame:
    """Left-join to a lookup table with unique keys, spreading each hot key across tasks.

    Lookup entries for ``hot_keys`` (see ``skew.get_top_skewed_groups``) are broadcast. Rows with
    those keys need no further match, so the shuffle join for the remaining keys distributes them
    by a hash of the whole row.
    """
    keys = list(keys)
    if hot_keys is None or is_broadcastable(lookup_df):
        return df.join(lookup_df, keys, "left")
    values = struct(*(name for name in lookup_df.columns if name not in keys))
    hot_lookup = (
        hot_keys.select(keys)
        .join(lookup_df, keys, "left")
        .select(*keys, values.alias("_hot"))
    )
    salt = when(isnull("_hot"), xxhash64(*keys)).otherwise(xxhash64(*df.columns))
    salted_lookup = lookup_df.select(
        *keys, xxhash64(*keys).alias("_lane"), values.alias("_other")
    )
    return (
        join_null_safe(df, broadcast(hot_lookup), keys, "left")
        .withColumn("_lane", salt)
        .join(salted_lookup, [*keys, "_lane"], "left")
        .withColumn("_entry", coalesce("_hot", "_other"))
        .select(*dict.fromkeys([*keys, *df.columns]), "_entry.*")
    )


def inner_join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner-join to a lookup table with unique keys, spreading each hot key across tasks.

    If ``lookup_df`` is too large to broadcast, an extra scan of the key columns of ``df`` finds the
    hot keys (at most one per task), so ``df`` should be cheap to read. Rows with a hot key are
    salted by a content hash, and the lookup entry is replicated once per salt, never more times
    than the key has rows. The join keys must have the same types on both sides.
    """
    keys = list(keys)
    non_null_df = df.dropna(subset=keys)
    hot_keys = (
        None
        if is_broadcastable(lookup_df)
        else get_top_skewed_groups(compute_group_sizes(non_null_df, keys))
    )
    if hot_keys is None:
        return df.join(lookup_df, keys)
    spark = df.sparkSession
    key_hash = xxhash64(*keys)
    is_hot = key_hash.isin(
        [hash_value for (hash_value,) in hot_keys.select(key_hash).collect()]
    )
    n_hot_salts = min(
        SALTS_PER_TASK * get_shuffle_partitions(spark), get_max_task_rows(spark)
    )
    n_salts = when(is_hot, n_hot_salts).otherwise(1)
    salted_df = non_null_df.withColumn("_salt", pmod(F.hash(*df.columns), n_salts))
    salted_lookup = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted_df.join(salted_lookup, [*keys, "_salt"]).drop("_salt")


def deduplicate_with_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by ``keys``, with the row count as ``n_rows`` and the minimum of other columns.

    If ``df`` already has an ``n_rows`` column, the existing counts are summed.
    """
    row_count = F.sum(N_ROWS) if N_ROWS in df.columns else count("*")
    min_exprs = [
        F.min(name).alias(name) for name in df.columns if name not in (*keys, N_ROWS)
    ]
    return df.groupBy(*keys).agg(row_count.alias(N_ROWS), *min_exprs)


def attach_counted(
    df: DataFrame, records: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join like :func:`attach_all`, but multiply ``n_rows`` by the match count to avoid fan-out.

    The joined values are exact where ``n_rows`` stays 1. Use this when duplicates only need to be
    counted: the cost stays linear however many duplicates a record has.
    """
    return join_deduplicated(df, deduplicate_with_counts(records, keys), keys, how)


def join_deduplicated(
    df: DataFrame, deduplicated_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join like :func:`attach_counted`, given the output of :func:`deduplicate_with_counts`."""
    return (
        df.join(deduplicated_df.withColumnRenamed(N_ROWS, "_matches"), list(keys), how)
        .withColumn(N_ROWS, col(N_ROWS) * coalesce("_matches", lit(1)))
        .drop("_matches")
    )
