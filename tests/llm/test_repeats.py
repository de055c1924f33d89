"""Tests for substring deduplication using phrase automata and suffix arrays."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rootzone.llm import buckets, phrase_automata, suffix_array
from rootzone.llm.corpus import select_keyed_texts
from rootzone.llm.stretches import WindowShape, shared_stretches
from tests.llm import brute_force, made_up
from tests.llm.brute_force import collect_multiset, split_words

parametrize_methods = pytest.mark.parametrize("method", [phrase_automata, suffix_array])


def outcome(deduped_df) -> Counter:
    rows = deduped_df.select("doc_id", "n_words", "n_removed", "text").collect()
    return Counter((*row[:3], tuple(split_words(row.text))) for row in rows)


def make_overlapping_documents(seed: int, n_docs: int) -> list[tuple]:
    """Generate documents that mix random words with overlapping slices of shared passages."""
    rng = random.Random(seed)
    passages = [made_up.words(rng, 150) for _ in range(4)]
    passages += [made_up.words(rng, 7) * 25, rng.choices("ab", k=200)]

    def make_segment() -> list[str]:
        start = rng.randrange(60)
        passage = rng.choice(passages)
        prefix = made_up.words(rng, rng.choice([0, 1, 30]))
        return prefix + passage[start : start + rng.choice([30, 49, 50, 51, 90])]

    texts = [
        made_up.join_with_random_whitespace(
            rng, sum((make_segment() for _ in range(3)), [])
        )
        for _ in range(n_docs)
    ]
    return list(zip(rng.sample(range(1000), n_docs), texts, strict=True))


@parametrize_methods
@pytest.mark.parametrize("width", [1, 6, 50])
def test_remove_repeats_matches_brute_force(spark, method, width):
    rows = make_overlapping_documents(width, 60)
    rows += made_up.make_edge_case_rows(2000, rows[0][1])
    deduped_df = method.remove_repeats(made_up.documents(spark, rows), width)
    assert outcome(deduped_df) == brute_force.remove_repeated_spans(rows, width)


@parametrize_methods
def test_splitting_skewed_buckets_preserves_results(strained, method):
    rows = make_overlapping_documents(0, 150)
    rows += [(3000 + i, rows[1][1]) for i in range(70)] + made_up.make_edge_case_rows(
        2000, rows[0][1]
    )
    deduped_df = method.remove_repeats(made_up.documents(strained, rows))
    assert outcome(deduped_df) == brute_force.remove_repeated_spans(rows, 50)


def test_bucket_size_is_bounded_when_all_documents_share_a_passage(strained):
    rng = random.Random(1)
    boilerplate = made_up.words(rng, 70)
    texts = (
        made_up.words(rng, 40) + boilerplate + made_up.words(rng, 40)
        for _ in range(200)
    )
    docs = made_up.documents(strained, list(enumerate(map(" ".join, texts))))

    def get_max_bucket_size(batch, shape):
        size = max(Counter(batch["bucket"].to_pylist()).values())
        return pa.record_batch(
            [[size]] * 5, ["id", "text_hash", "start", "stop", "source_id"]
        )

    sizes = buckets.match_chunks(docs, WindowShape(50), get_max_bucket_size)
    assert sizes.agg(F.max("id")).first()[0] <= 10


@parametrize_methods
def test_periodic_text_matches_brute_force(either_session, method):
    rng = random.Random(3)
    patterns = [made_up.words(rng, period) for period in (1, 2, 5, 31, 32, 33)] + [
        ["a"] * 24 + ["b"]
    ]

    def make_segment() -> list[str]:
        start = rng.randrange(40)
        return (rng.choice(patterns) * 300)[
            start : start + rng.choice([49, 50, 53, 70, 120, 250])
        ]

    rows = [
        (
            n,
            made_up.join_with_random_whitespace(
                rng, make_segment() + make_segment() + make_segment()
            ),
        )
        for n in range(60)
    ]
    deduped_df = method.remove_repeats(made_up.documents(either_session, rows))
    assert outcome(deduped_df) == brute_force.remove_repeated_spans(rows, 50)


def test_long_periodic_text_produces_few_candidate_spans(spark):
    docs = made_up.documents(
        spark, [(1, "tick tock " * 100_000), (2, "tick tock " * 100_000)]
    )
    assert shared_stretches(select_keyed_texts(docs), WindowShape(50)).count() <= 6


@parametrize_methods
def test_keeps_first_occurrence_and_preserves_whitespace(spark, method):
    rows = [
        (1, "a b c d"),
        (2, "  x\n\na b\tc\n y \n"),
        (3, "z a b c"),
        (4, "a b c d"),
        (5, "p q r p q r a b"),
        (6, "A b c"),
        (7, None),
    ]
    docs = made_up.with_clashing_columns(made_up.documents(spark, rows))
    deduped_df = method.remove_repeats(docs, 3)
    expected_changes = {2: "  x\n\ny \n", 3: "z ", 4: ""}
    assert (
        dict(deduped_df.select("doc_id", "text").collect())
        == dict(rows) | expected_changes
    )
    made_up.assert_conflicting_columns_preserved(deduped_df)


@pytest.mark.parametrize(
    "find", [phrase_automata.later_occurrences, suffix_array.repeated_spans]
)
def test_spans_include_offsets_and_source_id(spark, find):
    passage = " ".join(f"w{i}" for i in range(50))
    docs = made_up.documents(
        spark, [(8, f"x y {passage} z"), (3, passage), (5, "other")]
    )
    assert list(collect_multiset(find(docs), "id", "start", "stop", "source_id")) == [
        (8, 2, 52, 3)
    ]


@parametrize_methods
def test_removes_repeats_at_end_of_long_document(spark, method):
    rng = random.Random(2)
    words = made_up.words(rng, 200_000)
    rows = [(1, " ".join(words[-60:])), (2, " ".join(words)), (3, " ".join(words))]
    deduped_df = method.remove_repeats(made_up.documents(spark, rows))
    assert dict(deduped_df.select("doc_id", "n_removed").collect()) == {
        1: 0,
        2: 60,
        3: 200_000,
    }


@parametrize_methods
@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, ""), (2, " ")]])
def test_handles_empty_null_and_blank_input(spark, method, rows):
    deduped_df = method.remove_repeats(made_up.documents(spark, rows))
    assert collect_multiset(deduped_df) == Counter((*row, 0, 0) for row in rows)
