"""Tests for the ball tree index and BM25 ranked search."""

import random

import numpy as np
import pytest

from rootzone.llm import ball_tree, ranked_search
from rootzone.llm.ball_tree import BallTree, SparseVectors
from rootzone.llm.ranked_search import TermCounts, search
from rootzone.workspace import literal_table
from tests.llm import brute_force, made_up
from tests.llm.brute_force import collect_multiset

ITEM_SCHEMA = "item_id long, text string"


def to_sparse(matrix: np.ndarray) -> SparseVectors:
    return SparseVectors(*np.nonzero(matrix), matrix[matrix > 0], len(matrix))


@pytest.mark.parametrize("greatest", [1, 10**6])
@pytest.mark.parametrize("size", [1, 16, 17, 100, 777])
def test_tree_search_matches_matrix_product_including_ties(size, greatest):
    rng = np.random.default_rng(size)
    points = rng.integers(1, greatest + 1, (size, 60)) * (rng.random((size, 60)) < 0.15)
    points[:, 40:] = 0
    queries = rng.integers(1, 4, (50, 60)) * (rng.random((50, 60)) < 0.05)
    min_scores = rng.integers(1, 2 * greatest + 1, 50)
    scores = queries @ points.T
    hits = BallTree(to_sparse(points)).search(to_sparse(queries), min_scores, 5)
    assert hits.T.tolist() == [
        [query, point, scores[query, point]]
        for query in range(50)
        for point in np.argsort(-scores[query], kind="stable")[:5]
        if scores[query, point] >= min_scores[query]
    ]


def test_tree_search_prunes_unrelated_subtrees():
    rng = np.random.default_rng(0)
    topics = np.repeat(np.eye(16, dtype=np.int64), 10, axis=1)
    points = topics[rng.integers(0, 16, 4096)] * rng.integers(1, 1000, (4096, 160))
    tree = BallTree(to_sparse(points))
    tree.search(to_sparse(topics), np.ones(16, np.int64), 10)
    assert tree.leaves_scored < 0.15 * 16 * 4096 / ball_tree.LEAF_SIZE


def test_rankings_match_brute_force(either_session, monkeypatch):
    monkeypatch.setattr(ranked_search, "SEGMENT_BYTES", 5000)
    monkeypatch.setattr(ranked_search, "QUERIES_PER_BLOCK", 16)
    monkeypatch.setattr(ranked_search, "TREES_PER_SCOUT", 2)
    rng = random.Random(0)
    texts = [
        made_up.random_text(rng, rng.choice([1, 5, 30, 100])).title()
        for _ in range(400)
    ]
    texts += ["Ka_lo, MI!"] * 200 + [made_up.random_text(rng, 100_000)]
    rows = [
        *zip(rng.sample(range(1000), len(texts)), texts),
        *made_up.make_edge_case_rows(2000, "five ka"),
    ]
    items = [(item_id, made_up.random_text(rng, 1 + item_id)) for item_id in range(30)]
    items += [
        items[3],
        (3, "ka lo mi"),
        (None, "five"),
        (40, "unheard"),
        (41, texts[-1]),
    ]
    items += enumerate(made_up.EDGE_CASE_TEXTS, 50)
    docs = made_up.documents(either_session, rows)
    queries_df = literal_table(either_session, items, ITEM_SCHEMA)
    rankings_df = search(*map(made_up.with_clashing_columns, (docs, queries_df)))
    assert collect_multiset(rankings_df) == brute_force.bm25_top_k(rows, items)


def test_search_reuses_saved_term_counts_and_ignores_zero_weight_terms(
    spark, table, tmp_path
):
    rows = [(doc_id, "common " + "rare" * (doc_id < 5)) for doc_id in range(600)]
    TermCounts.build(made_up.documents(spark, rows)).table.write.parquet(
        f"{tmp_path}/counts"
    )
    items = [(1, "common"), (2, "common rare")]
    rankings_df = search(
        TermCounts(spark.read.parquet(f"{tmp_path}/counts")),
        table(ITEM_SCHEMA, *items),
        k=3,
    )
    assert collect_multiset(rankings_df) == brute_force.bm25_top_k(rows, items, k=3)
    assert sorted(collect_multiset(rankings_df, "item_id", "doc_id")) == [
        (2, 0),
        (2, 1),
        (2, 2),
    ]


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])]
)
def test_empty_corpus_or_queries_return_no_results(spark, table, rows, items):
    assert (
        search(made_up.documents(spark, rows), table(ITEM_SCHEMA, *items)).collect()
        == []
    )
