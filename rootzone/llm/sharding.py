"""Split a corpus into shards of nearly equal size using sample-based range partitioning.

Rows are ordered by a content hash. Evenly spaced quantiles of a size-weighted key sample give the
boundaries of many small ranges. Range sizes are then computed exactly, and oversized ranges are
resampled and split again. Large groups of duplicate texts are assigned to shards first, and each
shard's remaining capacity is filled with consecutive ranges. As a result, no task ever has to
sort a whole shard.
"""

import heapq
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    count,
    get,
    greatest,
    lit,
    lpad,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    split,
    struct,
    substring,
    when,
    xxhash64,
)

from rootzone.llm.corpus import document_key, unique_column_name, text_or_empty
from rootzone.llm.staging import stage
from rootzone.workspace import compute_aggregates

MAX_RANGES = 2**17
RANGE_BYTES = 2**30
DRAWS_PER_RANGE = 16
MAX_OVERLOAD = 0.25
KEY_CHARACTERS = 16


def document_size() -> Column:
    """Return the text's size in UTF-8 bytes (0 if null), plus one byte for a separator."""
    return octet_length(text_or_empty()).cast("long") + 1


def shard_documents(
    docs: DataFrame,
    n_shards: int,
    columns: Sequence[Column | str] = ("*",),
    tolerance: float = 0.01,
) -> DataFrame:
    """Select ``columns`` and assign each row a ``shard`` and a contiguous, 0-based ``slot`` in it.

    Duplicate texts stay together in id order, with null and empty texts treated as equal. A group
    is split and flagged as ``divided`` only if it exceeds the maximum shard size by itself, or if
    it would push even the least-loaded shard more than ``MAX_OVERLOAD`` above the mean. A shard's
    total :func:`document_size` differs from the mean by at most ``tolerance`` times the mean,
    unless there are too few small groups to balance the large ones. With fewer rows than shards,
    some shards stay empty. The result is independent of input order and partitioning.
    """
    if n_shards < 1 or not n_shards / MAX_RANGES <= tolerance <= 1:
        raise ValueError(
            f"Need a shard or more, and a tolerance from n_shards / {MAX_RANGES} to 1"
        )
    doc_id, text_hash = document_key()
    rows = stage(
        docs.select(
            struct(*columns).alias("row"),
            document_size().alias("size"),
            _to_sortable_string(text_hash).alias("key"),
            doc_id,
            monotonically_increasing_id().alias("copy"),
        )
    )
    total_bytes = compute_aggregates(rows, size=F.sum("size"))["size"] or 1
    max_range_bytes = max(
        min(tolerance * total_bytes / n_shards, RANGE_BYTES), total_bytes / MAX_RANGES
    )
    key_totals, heavy_groups = _compute_key_totals(rows, max_range_bytes)
    shard_by_key = _assign_heavy_groups(
        heavy_groups, n_shards, total_bytes / n_shards, tolerance
    )
    split_group_keys = [
        group.key for group in heavy_groups if group.key not in shard_by_key
    ]
    # Extend skewed keys so several tasks can sort a large group, even if it stays in one shard.
    for tiebreaker in ("id", "copy"):
        if skewed_keys := [group.key for group in heavy_groups if group.rows > 1]:
            key, extended_key = col("key"), concat(
                "key", _to_sortable_string(col(tiebreaker))
            )
            rows = rows.withColumn(
                "key", when(key.isin(skewed_keys), extended_key).otherwise(key)
            )
            key_totals, heavy_groups = _compute_key_totals(rows, max_range_bytes)
    ranges = _build_balanced_ranges(
        key_totals,
        max_range_bytes,
        [key + suffix for key in shard_by_key for suffix in ("", "~")],
    )
    shards, slot_offsets = _assign_ranges_to_shards(ranges, n_shards, shard_by_key)

    index_in_range = (
        row_number().over(Window.partitionBy("range").orderBy("key", "id", "copy")) - 1
    )
    placement = struct(
        _array_literal(shards, "int")[col("range")].alias("shard"),
        (_array_literal(slot_offsets, "long")[col("range")] + index_in_range).alias(
            "slot"
        ),
        substring("key", 1, KEY_CHARACTERS).isin(split_group_keys).alias("divided"),
    )
    temp_col = unique_column_name(rows.select("row.*"), "placement")
    return (
        rows.withColumn("range", _range_index([r.least for r in ranges[1:]]))
        .select("row.*", placement.alias(temp_col))
        .withColumns(
            {field: col(temp_col)[field] for field in ("shard", "slot", "divided")}
        )
        .drop(temp_col)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write each shard to a new ``shard=<n>`` partition, whose file names sort in slot order."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _to_sortable_string(number: Column) -> Column:
    """Encode the 64-bit ``number`` as an order-preserving hex string."""
    return lpad(F.hex(number.bitwiseXOR(lit(-(2**63)))), KEY_CHARACTERS, "0")


def _compute_key_totals(
    rows: DataFrame, max_range_bytes: float
) -> tuple[DataFrame, list[Row]]:
    """Compute per-key totals and collect the oversized ones (always fewer than ``MAX_RANGES``)."""
    agg_exprs = [F.sum("size").alias("size"), count("*").alias("rows")]
    key_totals = stage(rows.groupBy("key").agg(*agg_exprs))
    return key_totals, key_totals.filter(col("size") > max_range_bytes).collect()


def _assign_heavy_groups(
    heavy_groups: Iterable[Row], n_shards: int, mean: float, tolerance: float
) -> dict[str, int]:
    """Assign each group that stays unsplit to the least-loaded shard, largest group first."""
    load_heap = [(0, shard) for shard in range(n_shards)]
    shard_by_key = {}
    for key, size, n_rows in sorted(
        heavy_groups, key=lambda group: (-group.size, group.key)
    ):
        load, shard = load_heap[0]
        if n_rows == 1 or size <= min(
            (1 + tolerance) * mean, (1 + MAX_OVERLOAD) * mean - load
        ):
            shard_by_key[key] = shard
            heapq.heapreplace(load_heap, (load + size, shard))
    return shard_by_key


def _build_balanced_ranges(
    keys: DataFrame, max_range_bytes: float, boundaries: list[str]
) -> list[Row]:
    """Add ``boundaries`` until each range fits in ``max_range_bytes`` or contains a single key.

    Each sample has at most about ``DRAWS_PER_RANGE * MAX_RANGES`` keys, regardless of input size.
    """
    bytes_per_draw = max_range_bytes / DRAWS_PER_RANGE
    keys_to_split = keys
    while True:
        uniform_draw = pmod(xxhash64("key", lit(len(boundaries))), lit(2**40)) / 2**40
        sample = keys_to_split.filter(
            uniform_draw * bytes_per_draw < col("size")
        ).select("key", greatest("size", lit(bytes_per_draw)))
        boundaries = sorted(
            {
                *boundaries,
                *_weighted_quantiles(sorted(sample.collect()), max_range_bytes / 2),
            }
        )
        keys_with_range = keys.withColumn("range", _range_index(boundaries))
        range_stats = keys_with_range.groupBy("range").agg(
            F.sum("size").alias("size"),
            F.sum("rows").alias("rows"),
            F.min("key").alias("least"),
            F.max("key").alias("greatest"),
        )
        ranges = sorted(range_stats.collect())
        oversized = [
            r for r in ranges if r.size > max_range_bytes and r.least != r.greatest
        ]
        if not oversized:
            return ranges
        # Splitting off the last key ensures progress even if the next sample misses a range.
        boundaries += [r.greatest for r in oversized]
        keys_to_split = keys_with_range.filter(
            col("range").isin([r.range for r in oversized])
        )


def _weighted_quantiles(
    sample: Iterable[tuple[str, float]], step: float
) -> Iterator[str]:
    """Yield a boundary key whenever a range of the sorted sample would exceed weight ``step``."""
    range_weight = 0.0
    for key, weight in sample:
        if range_weight + weight > step:
            yield key
            range_weight = 0.0
        range_weight += weight


def _range_index(boundaries: Sequence[str]) -> Column:
    """Count the sorted ``boundaries`` at or below the row's key, using binary search."""
    boundary_array = _array_literal(boundaries, "string")
    strides = [2**power for power in reversed(range(len(boundaries).bit_length()))]

    def advance(index: Column, stride: Column) -> Column:
        can_advance = get(boundary_array, index + stride - 1) <= col("key")
        return when(can_advance, index + stride).otherwise(index)

    return aggregate(_array_literal(strides, "int"), lit(0), advance)


def _assign_ranges_to_shards(
    ranges: Sequence[Row], n_shards: int, shard_by_key: Mapping[str, int]
) -> tuple[list[int], list[int]]:
    """Return each range's shard and its starting slot within that shard.

    Unassigned ranges fill the shards to a common target size and are placed by their byte midpoint.
    """
    shards = [shard_by_key.get(r.least[:KEY_CHARACTERS]) for r in ranges]
    loads = [0] * n_shards
    for r, shard in zip(ranges, shards, strict=True):
        if shard is not None:
            loads[shard] += r.size
    unassigned_bytes = sum(r.size for r in ranges) - sum(loads)
    target_load = min(
        (unassigned_bytes + load) / n
        for n, load in enumerate(accumulate(sorted(loads)), 1)
    )
    shard_boundaries = list(
        accumulate(max(target_load - load, 0) for load in loads[:-1])
    )

    slot_offsets = []
    row_counts = [0] * n_shards
    byte_offset = 0
    for i, r in enumerate(ranges):
        if shards[i] is None:
            shards[i] = bisect_right(shard_boundaries, byte_offset + r.size / 2)
            byte_offset += r.size
        slot_offsets.append(row_counts[shards[i]])
        row_counts[shards[i]] += r.rows
    return shards, slot_offsets


def _array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal, passed as one string because it may have thousands of elements."""
    elements = split(lit(",".join(map(str, values))), ",") if values else array()
    return elements.cast(f"array<{element_type}>")
