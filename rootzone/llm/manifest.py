"""A Merkle manifest of a corpus: every document can be verified against one root digest.

Each language has a binary hash tree whose leaves are its documents, ordered by id. The roots of
those trees (*subroots*), ordered by language, are the leaves of a top-level tree (``crown``).

Trees are never collected. Each is split into aligned blocks of leaves, whose roots form the next
*tier*, and so on. Proofs are then propagated down through the tiers. A task therefore holds only
one block and its path to the root, which is all that a leaf update has to copy, so the versions
of a language never have to be grouped at the upper nodes that they all modify.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    isnull,
    lit,
    octet_length,
    sha2,
    shiftright,
    struct,
)

from rootzone.llm.hash_tree import (
    Node,
    copy_path,
    root_from_proof,
    build_subtree,
    iter_leaf_proofs,
)
from rootzone.llm.staging import stage, staged
from rootzone.operators.joins import left_join_lookup
from rootzone.operators.ordering import number_rows_by_range_partition, number_rows
from rootzone.operators.skew import (
    compute_group_sizes,
    get_top_skewed_groups,
    is_broadcastable,
)
from rootzone.sources.outputs import OutputFolder

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
BLOCK_LEVELS = 9

_NODES_SCHEMA = "tree string, index long, digest string"
_PROOF_TYPE = "array<struct<left: string, right: string>>"


def leaf_digest(row: Column, fields: Sequence[str] = FIELDS) -> Column:
    """Hash a struct's ``fields``, encoding each as ``<bytes>:<value>``, or ``-`` if null."""
    values = [row[name].cast("string") for name in fields]
    length_prefixed = [
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    ]
    return sha2(concat(*(coalesce(value, lit("-")) for value in length_prefixed)), 256)


def compute_merkle_root(leaf: Column, proof: Column) -> Column:
    """Compute the root digest from a ``leaf`` and its ``proof``. No manifest is required."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["left"], node, step["right"]), 256),
    )


@dataclass(frozen=True)
class Manifest:
    """The stored tiers of the per-language trees and the top-level tree, from the leaves up."""

    languages: Sequence[DataFrame]
    crown: Sequence[DataFrame]
    fields: Sequence[str]
    block_levels: int

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        fields: Sequence[str] = FIELDS,
        block_levels: int = BLOCK_LEVELS,
    ) -> "Manifest":
        """Build a manifest with one leaf per row.

        The block size, ``2 ** block_levels`` nodes, does not affect any digest. Null and empty
        values are distinct in every field, and the null language sorts first. Rows with the same
        id are ordered by digest, null ids sort last, and duplicate rows produce duplicate leaves.
        An empty table has a null root and no proofs.
        """
        if not fields or not 1 <= block_levels <= 16:
            raise ValueError(
                "A leaf needs a field, and a block has from 1 to 16 levels"
            )
        language_tiers = _build_tiers(_build_leaves(docs, fields), block_levels)
        subroots = language_tiers[-1].withColumns(
            {"lang": col("tree"), "tree": lit("")}
        )
        top_tree_tiers = _build_tiers(
            stage(number_rows(subroots, ["tree"], ["lang"], "index")), block_levels
        )
        return cls(language_tiers, top_tree_tiers, tuple(fields), block_levels)

    def root(self) -> str | None:
        """Return the root digest of the corpus, or ``None`` if it is empty."""
        root_row = self.crown[-1].first()
        return root_row.digest if root_row else None

    def proofs(self) -> DataFrame:
        """Return ``doc_id``, ``lang``, ``index``, ``leaf``, ``subroot`` and ``proof`` per row."""
        return self._at_leaves(self.languages[0])

    def versions(self, edits: DataFrame) -> DataFrame:
        """Return :meth:`proofs` with the manifest version produced by each row's edit in isolation.

        ``edits`` has ``before`` and ``after`` structs for each changed row. A version consists of
        the ``copied`` digests from its new leaf up to its ``version_root``; all other nodes are
        shared. An unchanged row copies nothing and keeps this manifest's root. An edit applies to
        all duplicates of its row, and is ignored if no row matches. If a row has multiple edits,
        the one with the smallest digest is used.
        """
        before, after = (
            leaf_digest(col(side), self.fields) for side in ("before", "after")
        )
        digests = edits.select(before.alias("digest"), after.alias("new_leaf"))
        changes = stage(
            digests.groupBy("digest").agg(F.min("new_leaf").alias("new_leaf"))
        )
        leaves, join_keys = self.languages[0], ["digest"]
        hot_keys = (
            None
            if is_broadcastable(changes)
            else get_top_skewed_groups(compute_group_sizes(leaves, join_keys))
        )
        return self._at_leaves(
            left_join_lookup(leaves, changes, join_keys, hot_keys)
        ).drop("new_leaf")

    def save(self, spark: SparkSession, path: str) -> None:
        """Atomically publish the manifest to ``path``, replacing any existing one."""
        with OutputFolder(spark, path).replacing() as writer:
            for name, tiers in (("languages", self.languages), ("crown", self.crown)):
                writer.notes[name] = len(tiers)
                for tier_index, tier in enumerate(tiers):
                    writer.parquet(f"{name}/{tier_index}", tier)
            settings = {"fields": self.fields, "block_levels": self.block_levels}
            writer.notes.update(settings, root=self.root())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Manifest":
        """Load the manifest most recently saved to ``path``."""
        folder = OutputFolder(spark, path)
        metadata = folder.notes()
        language_tiers, top_tree_tiers = (
            [
                folder.read(f"{name}/{tier_index}")
                for tier_index in range(metadata[name])
            ]
            for name in ("languages", "crown")
        )
        return cls(
            language_tiers,
            top_tree_tiers,
            tuple(metadata["fields"]),
            metadata["block_levels"],
        )

    def _at_leaves(self, leaves: DataFrame) -> DataFrame:
        leaf_proofs = _propagate_proofs(_block_proofs(self), leaves, self.block_levels)
        return leaf_proofs.withColumnsRenamed({"tree": "lang", "digest": "leaf"})


@staged
def _build_leaves(docs: DataFrame, fields: Sequence[str]) -> DataFrame:
    leaves = docs.select(
        col("lang").cast("string").alias("tree"),
        isnull("doc_id").alias("anonymous"),
        col("doc_id").cast("long"),
        leaf_digest(struct(*fields), fields).alias("digest"),
    )
    sort_columns = ["anonymous", "doc_id", "digest"]
    return number_rows_by_range_partition(leaves, ["tree"], sort_columns, "index").drop(
        "anonymous"
    )


def _build_tiers(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """Build tiers from ``leaves`` up, reducing blocks to their roots until one is left per tree."""

    def reduce_block(nodes: pa.Table) -> pa.Table:
        block_root = _build_block_root(nodes.sort_by("index"), levels)
        return pa.table(
            {
                "tree": nodes["tree"][:1],
                "index": nodes["block"][:1],
                "digest": [block_root.digest],
            }
        )

    (max_index,), tiers = leaves.agg(F.max("index")).first(), [leaves]
    for _ in range(math.ceil((max_index or 1).bit_length() / levels)):
        blocks = _group_by_block(tiers[-1].select("tree", "index", "digest"), levels)
        tiers.append(stage(blocks.applyInArrow(reduce_block, _NODES_SCHEMA)))
    return tiers


def _group_by_block(nodes: DataFrame, levels: int) -> GroupedData:
    return nodes.withColumn("block", shiftright("index", levels)).groupBy(
        "tree", "block"
    )


def _build_block_root(nodes: pa.Table, levels: int) -> Node:
    """Build a block's subtree. A partial block has full height unless it is the only block."""
    height = levels if nodes["block"][0].as_py() else (len(nodes) - 1).bit_length()
    return build_subtree(nodes["digest"].to_pylist(), height)


@staged
def _block_proofs(manifest: Manifest) -> DataFrame:
    """Compute the ``proof`` and ``subroot`` for the root of each block of documents."""

    def propagate_through_tiers(
        tiers: Sequence[DataFrame], proofs: DataFrame
    ) -> DataFrame:
        for tier in reversed(tiers):
            proofs = _propagate_proofs(proofs, tier, manifest.block_levels)
        return proofs

    *lower_tiers, root_tier = manifest.crown
    initial_columns = {
        "proof": array().cast(_PROOF_TYPE),
        "subroot": lit(None).cast("string"),
    }
    subroot_columns = {
        "tree": col("lang"),
        "index": lit(0).cast("long"),
        "subroot": col("digest"),
    }
    subroots = propagate_through_tiers(
        lower_tiers, root_tier.withColumns(initial_columns)
    ).withColumns(subroot_columns)
    return propagate_through_tiers(manifest.languages[1:-1], subroots)


def _propagate_proofs(
    block_roots: DataFrame, nodes: DataFrame, levels: int
) -> DataFrame:
    """Extend each block root's proof to the block's ``nodes``, applying any ``new_leaf`` edits."""
    has_edits = "new_leaf" in nodes.columns

    def add_proofs(block: pa.Table, parent: pa.Table) -> pa.Table:
        block = block.sort_by("index")
        parent_proof = tuple(
            (step["left"], step["right"]) for step in parent["proof"][0].as_py()
        )
        block_root = _build_block_root(block, levels)
        proofs = list(iter_leaf_proofs(block_root, parent_proof))
        new_columns = {
            "subroot": parent["subroot"].take(np.zeros(len(block), int)),
            "proof": pa.array(proofs, parent["proof"].type),
        }
        if has_edits:
            new_columns |= _build_version_columns(
                root_from_proof(block_root, parent_proof), block, proofs
            )
        input_columns = {
            name: block[name] for name in block.column_names if name != "block"
        }
        return pa.table(input_columns | new_columns)

    schema = ", ".join(f"{name} {dtype}" for name, dtype in nodes.dtypes)
    schema += f", subroot string, proof {_PROOF_TYPE}"
    if has_edits:
        schema += ", copied array<string>, version_root string"
    parents = block_roots.select(
        "tree", col("index").alias("block"), "subroot", "proof"
    )
    cogrouped = _group_by_block(nodes, levels).cogroup(parents.groupBy("tree", "block"))
    return cogrouped.applyInArrow(add_proofs, schema)


def _build_version_columns(
    root: Node, block: pa.Table, proofs: Sequence
) -> dict[str, pa.Array]:
    edits = zip(
        block["digest"].to_pylist(), block["new_leaf"].to_pylist(), proofs, strict=True
    )
    copied_paths = [
        (
            []
            if new in (None, old)
            else [node.digest for node in copy_path(root, proof, new)]
        )
        for old, new, proof in edits
    ]
    return {
        "copied": pa.array(copied_paths, pa.list_(pa.string())),
        "version_root": pa.array(
            [path[-1] if path else root.digest for path in copied_paths]
        ),
    }
