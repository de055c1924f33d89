"""Near-duplicate detection using a multi-index Hamming join on MinHash signatures.

Texts with the same shingle set are collapsed into one *node*, and nodes that share an index bucket
are candidates. Candidate pairs are never materialized. Instead, nodes are grouped into *tiles* of
bounded size. For each tile, a task compares signatures, verifies matches against the full shingle
sets, and emits edges between the components to merge.

1. Each node is compared with up to two bucket hubs: the most central and the most frequent.
   This takes one pass and connects nearly all nodes in a duplicate cluster of any size.
2. Buckets that still span multiple components are then searched exhaustively, after an exact
   bound prunes the nodes that share too few shingles with other components to match any of them.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    try_subtract,
    when,
    xxhash64,
)

from rootzone.llm.batches import (
    pack_binary,
    find_run_starts,
    rebatch_by_text_size,
    unpack_binary,
    rebatch_by_key,
)
from rootzone.llm.components import find_connected_components
from rootzone.llm.corpus import (
    DOC_KEY_COLUMNS,
    select_keyed_texts,
    document_key,
    select_kept_documents,
    text_bytes,
)
from rootzone.llm.minhash import (
    MinHash,
    build_index_entries,
    merge_linked_labels,
    compute_shingle_sets,
    compute_signatures,
)
from rootzone.llm.staging import max_group_size, stage, staged
from rootzone.operators.skew import (
    join_null_safe,
    join_group_totals,
    repartition_for_fanout,
)

MAX_SPOKE_ROWS = 32
BLOCK_ROWS = 512
BLOCK_SHINGLES = 500_000

_SKETCHES_SCHEMA = "doc_id long, id long, text_hash long, n_shingles long, set_digest binary, signature binary"


def find_near_duplicates(docs: DataFrame, scheme: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Texts are split on whitespace, and only A to Z are lowercased. ``component_id`` is the minimum
    id in the row's connected component, and the row is kept if it has that id. A text shorter than
    a shingle counts as one shingle; a null or blank text has no shingles and matches nothing.
    Duplicate rows get the same result. A row with a null id joins components like any other, but
    is kept, with a null ``component_id``, only if all ids in its component are null.
    """
    component_id = col("keeper.doc_id")
    return _assign_canonical_rows(docs, scheme).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, scheme: MinHash = MinHash()) -> DataFrame:
    """Deduplicate ``docs`` to one row per component found by :func:`find_near_duplicates`.

    Keeps the row with the minimum id. Only one is kept even if the id or entire row is duplicated.
    """
    is_canonical = expr("id = keeper.id AND text_hash = keeper.text_hash")
    return select_kept_documents(
        docs, _assign_canonical_rows(docs, scheme).withColumn("kept", is_canonical)
    )


@staged
def _assign_canonical_rows(docs: DataFrame, scheme: MinHash) -> DataFrame:
    """Return each row's keys and shingle count, with its component's first row as ``keeper``."""
    row_key = struct(*DOC_KEY_COLUMNS, "doc_id")
    sketches = stage(_compute_sketches(docs, scheme))
    nodes = stage(
        sketches.filter("n_shingles > 0")
        .groupBy("set_digest", "n_shingles", "signature")
        .agg(F.min(row_key).alias("first"))
        .withColumn("node", monotonically_increasing_id())
    )
    labeled_nodes = stage(
        nodes.join(_assign_components(docs, nodes, scheme), "node", "left").select(
            "set_digest", "first", coalesce("component", "node").alias("component")
        )
    )
    canonical_rows = labeled_nodes.groupBy("component").agg(
        F.min("first").alias("keeper")
    )
    canonical_by_digest = join_group_totals(
        labeled_nodes, canonical_rows, ["component"]
    ).select("set_digest", "keeper")
    return sketches.join(canonical_by_digest, "set_digest", "left").select(
        "doc_id",
        *DOC_KEY_COLUMNS,
        "n_shingles",
        coalesce("keeper", row_key).alias("keeper"),
    )


def _compute_sketches(docs: DataFrame, scheme: MinHash) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            shingle_sets = compute_shingle_sets(batch["text"], scheme)
            signature_values = compute_signatures(shingle_sets, scheme).ravel()
            yield pa.record_batch(
                {name: batch[name] for name in ("doc_id", *DOC_KEY_COLUMNS)}
                | {
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "set_digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "signature": pack_binary(
                        signature_values,
                        np.arange(len(shingle_sets) + 1) * scheme.length,
                    ),
                }
            )

    texts = docs.select(col("doc_id").cast("long"), *document_key(), text_bytes())
    return texts.mapInArrow(sketch_batches, _SKETCHES_SCHEMA)


def _assign_components(docs: DataFrame, nodes: DataFrame, scheme: MinHash) -> DataFrame:
    """Assign a ``component`` to each node that shares a bucket with another node."""
    entries = _find_colliding_entries(nodes, scheme)
    colliding_nodes = nodes.join(entries.select("node").distinct(), "node")
    nodes_with_text = select_keyed_texts(docs).join(
        colliding_nodes.select("*", "first.*"), DOC_KEY_COLUMNS
    )
    candidates = stage(
        nodes_with_text.select("node", "n_shingles", "signature", "text").distinct()
    )

    initial_labels = candidates.select("node", col("node").alias("component"))
    hub_assignments = stage(
        _assign_hubs(entries).join(candidates.select("node", "n_shingles"), "node")
    )
    tiles = _build_hub_tiles(
        hub_assignments, max_group_size(candidates, MAX_SPOKE_ROWS)
    )
    labels = stage(_merge(initial_labels, tiles, candidates, scheme))

    unresolved_groups = _find_unresolved_groups(entries, labels, candidates, scheme)
    tiles = _build_covering_tiles(
        unresolved_groups, max_group_size(candidates, BLOCK_ROWS)
    )
    return _merge(labels, tiles, candidates, scheme)


@staged
def _find_colliding_entries(nodes: DataFrame, scheme: MinHash) -> DataFrame:
    """Return the index entries of buckets with multiple nodes, with the node count as ``size``."""
    entries = build_index_entries(
        repartition_for_fanout(nodes.select("node", "signature"), "node"), scheme
    )
    bucket_sizes = entries.groupBy("bucket").agg(F.count("*").alias("size"))
    return entries.join(stage(bucket_sizes.filter("size > 1")), "bucket")


def _assign_hubs(entries: DataFrame) -> DataFrame:
    """Assign each node to its most central hub and its most frequent hub, which may be the same.

    A bucket's ``hub`` is its most central node: the one with the largest sum of bucket sizes.
    Among edited copies, this is the original or the closest copy to it.
    """
    centrality = entries.groupBy("node").agg(F.sum("size").alias("pull"))
    hub = F.max(struct("pull", "node")).alias("hub")
    bucket_hubs = entries.join(centrality, "node").groupBy("bucket").agg(hub)
    selected_hubs = array(F.max("hub"), F.max(struct("count", "hub"))["hub"])
    return (
        join_group_totals(entries, bucket_hubs, ["bucket"])
        .filter("node != hub.node")
        .groupBy("node", "hub")
        .count()
        .groupBy("node")
        .agg(selected_hubs["node"].alias("hubs"))
        .select("node", explode(array_distinct("hubs")).alias("hub"))
    )


def _build_hub_tiles(hub_assignments: DataFrame, block_rows: int) -> DataFrame:
    """Build tiles that each contain a hub and one block of the nodes assigned to it."""
    block_counts = hub_assignments.groupBy("hub").agg(
        ceil(F.sum(_block_fraction(block_rows))).alias("blocks")
    )
    spoke_rows = join_group_totals(hub_assignments, block_counts, ["hub"]).select(
        "hub", "node", pmod(xxhash64("node"), "blocks").alias("block")
    )
    hub_rows = block_counts.select(
        "hub", col("hub").alias("node"), _explode_range("blocks").alias("block")
    )
    return spoke_rows.unionByName(hub_rows).select(
        xxhash64("hub", "block").alias("tile"), "node", col("node").alias("component")
    )


@staged
def _find_unresolved_groups(
    entries: DataFrame, labels: DataFrame, candidates: DataFrame, scheme: MinHash
) -> DataFrame:
    """Return node groups that contain both endpoints of every edge that may still be missing.

    A group is a ``hub`` component plus the components of the buckets where it is the largest.
    A large near-duplicate cluster, which fills a bucket under almost every key, therefore takes
    one row per bucket and is searched only once.
    """
    bucket_components = stage(
        entries.join(labels, "node").select("bucket", "component").distinct()
    )
    mixed_buckets = (
        bucket_components.groupBy("bucket")
        .agg(_has_multiple_components())
        .filter("mixed")
    )
    bucket_components = stage(
        join_null_safe(bucket_components, mixed_buckets, ["bucket"], "left_semi")
    )
    unresolved_labels = join_group_totals(
        labels, bucket_components.select("component").distinct(), ["component"]
    )

    # At Jaccard threshold t, the overlap of two matching sets is at least t times the size of
    # either set, and at least t / (1 + t) times the sum of their sizes.
    numerator, denominator = scheme.threshold.as_integer_ratio()
    n_shared = col("n_shared")
    n_shingles = col("n_shingles")
    shared_counts = _count_shared_shingles(
        candidates.join(unresolved_labels, "node"), scheme
    )
    eligible_nodes = shared_counts.filter(
        n_shared * denominator >= n_shingles * numerator
    )
    size_aggs = [F.count("*").alias("weight"), F.min(n_shingles).alias("low")]
    bucket_components = bucket_components.join(
        eligible_nodes.groupBy("component").agg(*size_aggs), "component"
    )
    bucket_stats = bucket_components.groupBy("bucket").agg(
        F.max(struct("weight", "component"))["component"].alias("hub"),
        F.min("low").alias("smallest"),
        _has_multiple_components(),
    )
    groups = (
        join_group_totals(bucket_components, bucket_stats.filter("mixed"), ["bucket"])
        .groupBy("hub", "component")
        .agg(F.min("smallest").alias("smallest"))
    )
    return (
        eligible_nodes.join(groups, "component")
        .filter(
            n_shared * (numerator + denominator)
            >= (n_shingles + col("smallest")) * numerator
        )
        .select("hub", "node", "component", "n_shingles")
    )


@staged
def _count_shared_shingles(candidates: DataFrame, scheme: MinHash) -> DataFrame:
    """Count the shingles each node shares with other components, omitting nodes with none."""

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            shingle_sets = [
                shingles.view(np.int64)
                for shingles in compute_shingle_sets(batch["text"], scheme)
            ]
            yield batch.drop_columns("text").append_column(
                "shingles", pa.array(shingle_sets)
            )

    texts = candidates.select("node", "component", "text")
    node_shingles = stage(
        texts.mapInArrow(
            extract_shingles, "node long, component long, shingles array<long>"
        )
    )
    with_counts = node_shingles.withColumn("n_shingles", size("shingles").cast("long"))
    shingles = with_counts.withColumn("shingle", explode("shingles")).drop("shingles")
    shared_shingles = (
        shingles.groupBy("shingle").agg(_has_multiple_components()).filter("mixed")
    )
    return (
        join_null_safe(shingles, shared_shingles, ["shingle"], "left_semi")
        .groupBy("node", "component", "n_shingles")
        .agg(F.count("*").alias("n_shared"))
    )


def _build_covering_tiles(groups: DataFrame, block_rows: int) -> DataFrame:
    """Build two-block tiles that pair each node outside the hub component with its whole group."""
    is_outer = col("component") != col("hub")
    block_counts = groups.groupBy("hub").agg(
        ceil(F.sum(when(is_outer, _block_fraction(block_rows)).otherwise(0))).alias(
            "outer"
        ),
        ceil(F.sum(when(is_outer, 0).otherwise(_block_fraction(block_rows)))).alias(
            "inner"
        ),
    )
    n_outer = col("outer")
    n_blocks = col("outer") + col("inner")
    node_hash = xxhash64("node")
    block = when(is_outer, pmod(node_hash, n_outer)).otherwise(
        n_outer + pmod(node_hash, "inner")
    )
    tile = xxhash64("hub", least("block", "partner"), greatest("block", "partner"))
    return (
        join_group_totals(groups, block_counts.filter(n_outer > 0), ["hub"])
        .withColumn("block", block)
        .withColumn(
            "partner", _explode_range(when(is_outer, n_blocks).otherwise(n_outer))
        )
        .filter((col("block") != col("partner")) | (n_blocks == 1))
        .select(tile.alias("tile"), "node", "component")
    )


def _merge(
    labels: DataFrame, tiles: DataFrame, candidates: DataFrame, scheme: MinHash
) -> DataFrame:
    """Merge components that are linked within any of ``tiles``, and return updated ``labels``."""

    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_tile_links(batch, scheme) for batch in rebatch_by_key(batches, "tile")
        )

    tile_rows = tiles.join(candidates.select("node", "signature", "text"), "node")
    sorted_rows = repartition_for_fanout(tile_rows, "tile").sortWithinPartitions(
        "tile", "node"
    )
    roots = find_connected_components(
        sorted_rows.mapInArrow(find_links, "node long, root long")
    )
    return labels.join(
        roots.withColumnRenamed("node", "component"), "component", "left"
    ).select("node", coalesce("root", "component").alias("component"))


def _find_tile_links(tiles: pa.RecordBatch, scheme: MinHash) -> pa.RecordBatch:
    shingle_sets = compute_shingle_sets(tiles["text"], scheme)
    signatures = unpack_binary(tiles["signature"], scheme.dtype)[0].reshape(
        -1, scheme.length
    )
    old_labels = tiles["component"].to_numpy()
    tile_bounds = [*find_run_starts(tiles["tile"].to_numpy()), len(tiles)]
    new_labels = np.concatenate(
        [
            merge_linked_labels(
                old_labels[a:b], signatures[a:b], shingle_sets[a:b], scheme
            )
            for a, b in pairwise(tile_bounds)
        ]
    )
    changed = old_labels != new_labels
    return pa.record_batch({"node": old_labels[changed], "root": new_labels[changed]})


def _has_multiple_components() -> Column:
    return (F.min("component") < F.max("component")).alias("mixed")


def _block_fraction(block_rows: int) -> Column:
    """Return the fraction of a block's capacity that a node uses."""
    shingle_fraction = least(col("n_shingles") / BLOCK_SHINGLES, lit(1))
    return greatest(shingle_fraction, lit(1 / block_rows))


def _explode_range(count: Column | str) -> Column:
    return explode(sequence(lit(0).cast("long"), try_subtract(count, lit(1))))
