"""Tests for the inverted index and benchmark contamination detection."""

import random
from collections import Counter

import pytest

from rootzone.llm import inverted_index, routing
from rootzone.llm.decontamination import drop_contaminated, find_contamination
from rootzone.llm.inverted_index import InvertedIndex
from rootzone.workspace import literal_table
from tests.llm import brute_force, made_up
from tests.llm.brute_force import collect_multiset

ITEM_SCHEMA = "item_id long, text string"
REPORT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids")


@pytest.fixture
def small_segments(monkeypatch):
    monkeypatch.setattr(inverted_index, "SEGMENT_BYTES", 2000)
    monkeypatch.setattr(inverted_index, "PHRASES_PER_BLOCK", 50)
    monkeypatch.setattr(inverted_index, "CANDIDATES_AT_ONCE", 100)


def test_contamination_matches_brute_force(either_session, small_segments):
    rng = random.Random(0)
    questions = [made_up.words(rng, length) for length in (3, 9, 10, 11, 25, 40) * 2]
    items = [(item_id, " ".join(words)) for item_id, words in enumerate(questions)]
    items += [items[4], (100, items[4][1]), (None, "five"), (101, None), (102, "?!")]
    items += [(103, "again " * 12), (104, "ÉCOLE straße"), (105, "école")]

    def make_quote() -> str:
        start = rng.choice([0, 0, 1, 5])
        quote = rng.choice(questions)[start : start + rng.choice([9, 10, 11, 40])]
        return rng.choice([" ", ", ", "_", "\n"]).join(w.capitalize() for w in quote)

    rows = [
        (n, f"{make_quote()} {made_up.random_text(rng, n % 7)}{make_quote()}")
        for n in range(120)
    ]
    rows += made_up.make_edge_case_rows(2000, items[5][1])
    docs_df = made_up.with_clashing_columns(made_up.documents(either_session, rows))
    result_df = find_contamination(
        docs_df, literal_table(either_session, items, ITEM_SCHEMA)
    )
    assert collect_multiset(result_df, *REPORT_COLUMNS) == brute_force.contamination(
        rows, items
    )


@pytest.mark.parametrize("slop", [0, 1, 3])
def test_proximity_search_matches_brute_force(spark, table, small_segments, slop):
    rng = random.Random(slop)
    texts = [rng.choices("abcd", [8, 4, 2, 1], k=rng.randrange(40)) for _ in range(80)]
    phrases = [
        (str(n), rng.choices("abcde", [4, 4, 4, 2, 1], k=1 + n % 5)) for n in range(60)
    ]
    index = InvertedIndex.build(
        made_up.documents(spark, list(enumerate(map(" ".join, texts))))
    )
    matches_df = index.search(
        table("label string, terms array<string>", *phrases), slop
    )
    joined_df = matches_df.join(index.documents(), ["segment", "document"])
    assert collect_multiset(
        joined_df, "doc_id", "label", "start", "stop", "exact"
    ) == Counter(
        (doc_id, label, start, stop, stop - start == len(phrase))
        for doc_id, terms in enumerate(texts)
        for label, phrase in phrases
        for start, stop in brute_force.find_minimal_spans(terms, phrase, slop)
    )


def test_saved_index_distinguishes_exact_from_near_matches(spark, table, tmp_path):
    texts = ["so A, b: c d", "a b well c", "a b", "c d", "x " * 10**6 + "b c d"]
    docs_df = made_up.documents(spark, list(enumerate(texts, 1)), partitions=1)
    InvertedIndex.build(docs_df).postings.write.parquet(f"{tmp_path}/index")
    index = InvertedIndex(spark.read.parquet(f"{tmp_path}/index"))
    result_df = find_contamination(index, table(ITEM_SCHEMA, (7, "a b c d")), window=3)
    assert sorted(
        collect_multiset(
            result_df, "doc_id", "spans", "n_hit", "n_near", "contaminated"
        )
    ) == [
        (1, ((1, 4), (2, 5)), 4, 0, True),
        (2, (), 0, 1, False),
        (3, (), 0, 0, False),
        (4, (), 0, 0, False),
        (5, ((10**6, 10**6 + 3),), 3, 0, True),
    ]


def test_common_word_phrases_route_only_to_segments_with_their_pairs(
    spark, table, small_segments
):
    rng = random.Random(0)
    vocabulary = [f"w{i}" for i in range(100)]
    texts = [rng.choices(vocabulary, k=500) for _ in range(30)]
    docs_df = made_up.documents(spark, [*enumerate(map(" ".join, texts))])
    postings_df = InvertedIndex.build(docs_df).postings
    phrases = [texts[0][:10], texts[1][:3] + texts[1][4:8] + texts[1][9:12]]
    phrases += [rng.choices(vocabulary, k=10) for _ in range(300)]
    phrases_df = table("phrase long, terms array<binary>", *enumerate(phrases))
    routes_df = routing.route(
        phrases_df, postings_df.filter("clues IS NOT NULL"), slop=2
    )
    assert collect_multiset(routes_df, "phrase") == {(0,): 1, (1,): 1}


def test_only_contaminated_rows_are_dropped(spark, table):
    clean_rows = [(1, "a c"), (None, "b"), (2, None), (2, None)]
    docs_df = made_up.documents(spark, [(1, "x a b"), (None, "a b"), *clean_rows])
    clean_df = drop_contaminated(
        made_up.with_clashing_columns(docs_df), table(ITEM_SCHEMA, (0, "a b"))
    )
    assert collect_multiset(clean_df, "doc_id", "text") == Counter(clean_rows)
    made_up.assert_conflicting_columns_preserved(clean_df)


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])]
)
def test_handles_empty_corpus_or_benchmark(spark, table, rows, items):
    result_df = find_contamination(
        made_up.documents(spark, rows), table(ITEM_SCHEMA, *items)
    )
    assert collect_multiset(result_df, *REPORT_COLUMNS) == brute_force.contamination(
        rows, items
    )
