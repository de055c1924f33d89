"""Tests for MinHash signatures, the signature index and near-duplicate clustering."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import collect_set

from rootzone.llm import near_duplicates
from rootzone.llm.components import find_connected_components
from rootzone.llm.minhash import (
    MinHash,
    build_index_entries,
    compute_shingle_sets,
    compute_signatures,
)
from rootzone.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm import brute_force, made_up
from tests.llm.brute_force import collect_multiset


def make_near_duplicate_rows(seed: int) -> list[tuple]:
    """Generate pairs around the threshold, an edit chain, a dense cluster and templated texts."""
    rng, texts = random.Random(seed), []
    for i in range(40):
        original = made_up.words(rng, 150)
        texts += [original, made_up.replace_random_words(rng, original, i % 8)]
    texts.append(made_up.words(rng, 150))
    for _ in range(25):
        texts.append(made_up.replace_random_words(rng, texts[-1], 3))
    cluster_base = made_up.words(rng, 120)
    template = made_up.words(rng, 80)
    texts += [
        made_up.replace_random_words(rng, cluster_base, rng.randrange(7))[
            rng.randrange(9) :
        ]
        for _ in range(120)
    ]
    texts += [template + made_up.words(rng, rng.randrange(8, 40)) for _ in range(60)]
    ids = rng.sample(range(1000), len(texts))
    return [
        (doc_id, made_up.join_with_random_whitespace(rng, text))
        for doc_id, text in zip(ids, texts, strict=True)
    ]


def test_components_match_brute_force(either_session):
    rows = make_near_duplicate_rows(0)
    rows += made_up.make_edge_case_rows(2000, rows[0][1].upper()) + [
        (3000, "ONE two THREE four")
    ]
    docs_df = made_up.with_clashing_columns(made_up.documents(either_session, rows))
    assert collect_multiset(
        find_near_duplicates(docs_df)
    ) == brute_force.connected_components(rows)


def test_jaccard_threshold_is_inclusive(spark):
    def make_text(prefix: str, n_shingles: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 4))

    rows = [
        (1, make_text("a", 400)),
        (2, make_text("a", 300)),
        (3, make_text("b", 400)),
        (4, make_text("b", 299)),
    ]
    rows += [(5, make_text("c", 300_000)), (6, make_text("c", 225_000))]
    result_df = find_near_duplicates(made_up.documents(spark, rows)).select(
        "doc_id", "component_id"
    )
    assert dict(result_df.collect()) == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 5}


def test_merge_scales_linearly_on_dense_clusters_and_templates(strained, monkeypatch):
    rng = random.Random(1)
    original = made_up.words(rng, 150)
    template = made_up.words(rng, 100)
    texts = [
        made_up.replace_random_words(rng, original, n_edits)
        for n_edits in [12, 1, 2] * 100
    ]
    variants = [template + made_up.words(rng, 50) for _ in range(100)]
    texts += [*variants, *(variant + ["again"] for variant in variants)]
    rows = list(enumerate(map(" ".join, texts)))
    tile_row_counts = []
    original_merge = near_duplicates._merge

    def merge_spy(labels, tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_merge(labels, tiles, *args)

    monkeypatch.setattr(near_duplicates, "_merge", merge_spy)
    result_df = find_near_duplicates(made_up.documents(strained, rows))
    assert collect_multiset(result_df) == brute_force.connected_components(rows)
    assert sum(tile_row_counts) < 3 * len(rows)


def test_keeps_one_row_per_component(spark):
    rows = [
        (2, "a b"),
        (2, "a b"),
        (3, "A  b"),
        (None, "a b"),
        (None, "c"),
        (4, None),
        (5, None),
    ]
    deduped_df = drop_near_duplicates(
        made_up.with_clashing_columns(made_up.documents(spark, rows))
    )
    expected = [(2, "a b"), (None, "c"), (4, None), (5, None)]
    assert collect_multiset(deduped_df, "doc_id", "text") == dict.fromkeys(expected, 1)
    made_up.assert_conflicting_columns_preserved(deduped_df)


def test_empty_input_returns_no_rows(spark):
    result_df = find_near_duplicates(made_up.documents(spark, []))
    assert (
        result_df.columns == ["doc_id", "n_shingles", "component_id", "kept"]
        and result_df.isEmpty()
    )


@pytest.mark.parametrize(
    "scheme", [MinHash(), MinHash(bits=8, chunks=6, chunk_errors=2)]
)
def test_signatures_within_hamming_radius_share_a_bucket(table, scheme):
    """Cover the worst case, where mismatches are spread as evenly as possible across chunks."""
    rng = np.random.default_rng(0)
    original = rng.integers(0, 256, scheme.length).astype(scheme.dtype)

    def perturb_signature(distance: int) -> bytes:
        positions = rng.permuted(
            np.arange(scheme.length).reshape(scheme.chunks, -1), axis=1
        )
        signature = original.copy()
        signature[rng.permutation(positions).T.ravel()[:distance]] ^= 1
        return signature.tobytes()

    rows = [
        (node, perturb_signature(scheme.radius + (node > 50))) for node in range(1, 101)
    ]
    signatures_df = table("node long, signature binary", (0, original.tobytes()), *rows)
    buckets_df = (
        build_index_entries(signatures_df, scheme)
        .groupBy("bucket")
        .agg(collect_set("node"))
    )
    candidates = {
        node for _, nodes in buckets_df.collect() if 0 in nodes for node in nodes
    }
    assert candidates == set(range(51))


def test_signature_distances_have_binomial_mean_and_variance():
    scheme = MinHash()
    texts = [
        " ".join(f"{n}-{i}" for i in range(size))
        for n in range(1000)
        for size in (84, 64)
    ]
    signatures = compute_signatures(
        compute_shingle_sets(pa.array(texts), scheme), scheme
    )
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(scheme.length / 4, rel=0.02)
    assert distances.var() == pytest.approx(scheme.length * 3 / 16, rel=0.15)
    assert scheme.miss_probability(0.75) < 1e-6


def test_rejects_index_config_with_insufficient_recall():
    with pytest.raises(ValueError, match="shorter chunks"):
        MinHash(similarity=0.5)


def test_path_and_star_graphs_each_form_one_component(table):
    path = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((5000, leaf) for leaf in range(1000, 1300)),
        (7000, 7000),
    ]
    roots = dict(
        find_connected_components(table("node long, root long", *edges)).collect()
    )
    star_roots = dict.fromkeys([*range(1001, 1300), 5000], 1000)
    assert roots == dict.fromkeys(range(1, 300), 0) | star_roots
