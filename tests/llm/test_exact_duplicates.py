"""Tests for the Patricia trie and exact deduplication."""

import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from rootzone.llm import exact_duplicates
from rootzone.llm.exact_duplicates import drop_exact_duplicates, find_exact_duplicates
from rootzone.llm.patricia import Owner, PatriciaTrie
from tests.llm import brute_force, made_up
from tests.llm.brute_force import collect_multiset


@given(st.lists(st.text("ab\0", max_size=6).map(str.encode)), st.integers(0, 10_000))
def test_trie_retains_or_spills_all_rows_of_a_key_together(keys, capacity):
    trie, spilled = PatriciaTrie(), []
    for i, key in enumerate(keys):
        if not trie.add(key, owner := Owner(-i, 1, [i])):
            spilled.append((key, owner))
        elif trie.weight > capacity:
            spilled += trie.spill()
    in_memory = dict(trie.items())
    assert bool(in_memory) == bool(keys) and not in_memory.keys() & dict(spilled).keys()
    actual = [
        (part, key)
        for key, owner in [*in_memory.items(), *spilled]
        for part in owner.parts
    ]
    assert sorted(actual) == list(enumerate(keys))
    assert all(
        (o.least_id, o.n_rows) == (-max(o.parts), len(o.parts))
        for o in in_memory.values()
    )


def test_trie_supports_deeply_nested_prefixes():
    trie = PatriciaTrie()
    for length in range(1500):
        trie.add(b"a" * length, Owner(length, 1, [length]))
    assert [len(key) for key, _ in trie.items()] == list(range(1500))


@pytest.fixture
def passes(monkeypatch):
    """Record whether each deduplication pass was salted."""
    salted_flags = []
    original_settle = exact_duplicates._settle

    def settle_spy(*args, **kwargs):
        salted_flags.append("salt" in kwargs)
        return original_settle(*args, **kwargs)

    monkeypatch.setattr(exact_duplicates, "_settle", settle_spy)
    return salted_flags


def test_duplicate_groups_match_brute_force(either_session):
    rng = random.Random(0)
    pages = [made_up.words(rng, rng.randrange(6)) for _ in range(150)]
    texts = [
        made_up.join_with_random_whitespace(rng, rng.choice(pages)) for _ in range(600)
    ]
    texts += ["a b", " a b", "a b ", "\ta\r\n\vb", "A b", "a b", "ab", " ", "\n\n"]
    texts += [
        page := made_up.random_text(rng, 300_000),
        page.replace(" ", "  "),
        page + ".",
    ]
    rows = [*enumerate(texts), *made_up.make_edge_case_rows(2000, "a  b")]
    docs_df = made_up.with_clashing_columns(made_up.documents(either_session, rows))
    assert collect_multiset(
        find_exact_duplicates(docs_df)
    ) == brute_force.exact_duplicate_groups(rows)


def test_hash_collisions_are_not_merged_when_trie_spills(spark, monkeypatch, passes):
    monkeypatch.setattr(exact_duplicates, "_content_hash", lambda: lit(0).cast("long"))
    rows = [(doc_id, f"page {doc_id % 60:03b}".ljust(20, ".")) for doc_id in range(120)]
    result_df = find_exact_duplicates(made_up.documents(spark, rows), trie_bytes=40_000)
    assert collect_multiset(result_df) == brute_force.exact_duplicate_groups(rows)
    assert len(passes) > 1 and not any(passes)


def test_hot_key_is_merged_in_salted_pass(spark, monkeypatch, passes):
    monkeypatch.setattr(exact_duplicates, "COMBINE_BYTES", 20_000)
    rows = [
        (doc_id, f"own {doc_id}" if doc_id % 3 else "hot " * 2000)
        for doc_id in range(600)
    ]
    result_df = find_exact_duplicates(made_up.documents(spark, rows), trie_bytes=10**6)
    assert collect_multiset(result_df) == brute_force.exact_duplicate_groups(rows)
    assert passes == [False, True, False]


def test_keeps_one_unmodified_row_per_group(spark):
    rows = [
        (3, "a  b"),
        (4, "a b"),
        (None, "a\nb"),
        (5, "c"),
        (5, "c"),
        (None, None),
        (None, ""),
    ]
    rows += [(6, "d e"), (6, "d\te")]
    deduped_df = drop_exact_duplicates(
        made_up.with_clashing_columns(made_up.documents(spark, rows))
    )
    assert collect_multiset(deduped_df, "doc_id") == Counter(
        [(3,), (5,), (6,), (None,)]
    )
    assert deduped_df.filter("doc_id = 3").first().text == "a  b"
    made_up.assert_conflicting_columns_preserved(deduped_df)


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(made_up.documents(spark, [])).collect() == []
