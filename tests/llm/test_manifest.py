"""Tests for persistent Merkle trees and the corpus manifest."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from rootzone.llm import hash_tree
from rootzone.llm.manifest import Manifest, compute_merkle_root
from rootzone.llm.queries import manifest_digests
from rootzone.workspace import literal_table
from tests.llm import brute_force, made_up
from tests.llm.brute_force import collect_multiset

DOCUMENT_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
EDIT_SCHEMA = f"before struct<{DOCUMENT_SCHEMA}>, after struct<{DOCUMENT_SCHEMA}>"


def make_block_boundary_rows() -> list[tuple]:
    """Generate language groups sized around block boundaries, plus all edge-case rows."""
    rng = random.Random(0)
    sizes = {None: 5, "": 1, "B": 2, "a": 4, "é": 16, "\uffff": 17, "🌳": 3, "en": 70}
    langs = [lang for lang, size in sizes.items() for _ in range(size)]
    ids = rng.sample(range(-500, 500), len(langs))
    rows = [
        (n, rng.choice(["web", "", None]), lang, n, f"é{n}")
        for n, lang in zip(ids, langs)
    ]
    edge_cases = made_up.make_edge_case_rows(9, "x")
    rows += [
        (n, "-", "odd", text and len(text) or None, text) for n, text in edge_cases
    ]
    return [
        *rows,
        (900, "web", "en", 1, "long " * 10**5),
        *[(901, "web", "en", 1, "again")] * 30,
    ]


def make_edits(rows: list[tuple]) -> dict[tuple, tuple]:
    # Simulate tampering with synthetic edits.
    edits = {row: (*row[:3], -1, row[4]) for row in [*rows[::3], rows[5], rows[-1]]}
    return edits | {rows[1]: rows[1], (1, "not", "a", 1, "row"): rows[0]}


@given(
    st.integers(1, 40).flatmap(
        lambda size: st.tuples(st.just(size), st.integers(0, size - 1))
    )
)
def test_update_copies_one_path_and_shares_remaining_nodes(case):
    size, index = case
    leaves = [brute_force.digest(str(i)) for i in range(size)]
    root = hash_tree.build_subtree(leaves, (size - 1).bit_length())
    copies = hash_tree.copy_path(
        root, [*hash_tree.iter_leaf_proofs(root, ())][index], "new"
    )

    def collect_node_ids(node: hash_tree.Node) -> set[int]:
        return {id(node)}.union(*map(collect_node_ids, node.children))

    levels = brute_force.build_merkle_levels(
        [*leaves[:index], "new", *leaves[index + 1 :]]
    )
    assert [node.digest for node in copies] == [
        level[index >> n] for n, level in enumerate(levels)
    ]
    assert collect_node_ids(copies[-1]) - collect_node_ids(root) == set(map(id, copies))
    assert root.digest == brute_force.build_merkle_levels(leaves)[-1][0]


@pytest.mark.parametrize("size", [0, 1, None])
def test_digests_match_brute_force(table, size):
    rows = make_block_boundary_rows()[:size]
    edits = make_edits(make_block_boundary_rows())
    docs_df = made_up.with_clashing_columns(table(DOCUMENT_SCHEMA, *rows))
    result_df = manifest_digests(docs_df, table(EDIT_SCHEMA, *edits.items()))
    assert collect_multiset(result_df) == brute_force.manifest_entries(rows, edits)


def test_saved_multi_tier_manifest_preserves_versions_and_proofs(strained, tmp_path):
    rows = make_block_boundary_rows()
    edits = make_edits(make_block_boundary_rows())
    docs_df = literal_table(strained, rows[::-1], DOCUMENT_SCHEMA).repartition(5)
    Manifest.build(docs_df, block_levels=2).save(strained, str(tmp_path))
    manifest = Manifest.load(strained, str(tmp_path))
    assert (len(manifest.languages), len(manifest.crown)) == (5, 3)

    versions = manifest.versions(
        literal_table(strained, edits.items(), EDIT_SCHEMA)
    ).collect()
    root = manifest.root()
    expected = brute_force.manifest_entries(rows, edits)
    assert sorted(
        (v.leaf, v.subroot, root, v.version_root) for v in versions
    ) == sorted((*entry[1:4], entry[5]) for entry in expected.elements())
    assert all(
        len(v.copied) == (len(v.proof) + 1) * (v.version_root != root) for v in versions
    )
    roots_df = manifest.proofs().select(
        compute_merkle_root(col("leaf"), col("proof")).alias("root")
    )
    assert collect_multiset(roots_df) == {(root,): len(rows)}
