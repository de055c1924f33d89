"""Tests for byte-pair encoding: parity with tiktoken and lossless round trips."""

import random
from collections import Counter

import pytest
import tiktoken
from pyspark.sql import functions as F

from rootzone.llm import bpe
from tests.llm import made_up
from tests.llm.brute_force import collect_multiset

BYTE_VOCABULARY = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary(spark):
    return bpe.load_vocabulary(spark)


def expected_token_ids(rows: list[tuple], vocabulary: bpe.Vocabulary) -> Counter:
    ranks = dict(zip(*vocabulary.tokens.to_pydict().values(), strict=True))
    encoding = tiktoken.Encoding(
        "test", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return Counter(
        (doc_id, tuple(encoding.encode_ordinary(text or ""))) for doc_id, text in rows
    )


def test_token_ids_match_tiktoken_and_round_trip(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(bpe, "ENCODE_BYTES", 20_000)
    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", 0)
    rng = random.Random(0)
    pieces = [*"ab 1\n\t'.é漢🌳\x00\x1c\x85\u00a0\u3000٣²"]
    pieces += ["'s", "'ll", "  ", " the", "<|endoftext|>"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(60))) for _ in range(500)]
    texts += [
        made_up.random_text(rng, 50_000),
        " " * 3000 + "x",
        "".join(made_up.words(rng, 3000)),
    ]
    texts += [
        letter * length for letter in "a=" for length in (2, 3, 5, 254, 255, 256, 257)
    ]
    rows = [*enumerate(texts), *made_up.make_edge_case_rows(2000, "Hello, world!")]
    docs_df = made_up.with_clashing_columns(made_up.documents(spark, rows))
    result_df = bpe.round_trip(docs_df, vocabulary)
    assert collect_multiset(result_df, "doc_id", "token_ids") == expected_token_ids(
        rows, vocabulary
    )
    assert all(row.decoded == (row.text or "").encode() for row in result_df.collect())
    made_up.assert_conflicting_columns_preserved(result_df, "decoded")


def test_unicode_pretokenization_matches_tiktoken(spark, vocabulary):
    characters = [chr(code) for code in range(0x40000) if not 0xD800 <= code < 0xE000]
    rows = [(n, "".join(f"{c}'s" for c in characters[n::64])) for n in range(64)]
    encoded_df = bpe.encode(made_up.documents(spark, rows, 8), vocabulary)
    assert (
        collect_multiset(encoded_df, "doc_id", "token_ids").keys()
        == expected_token_ids(rows, vocabulary).keys()
    )


@pytest.mark.parametrize("longest_sql_word", [0, 255])
def test_merges_leftmost_lowest_rank_pair_first(spark, monkeypatch, longest_sql_word):
    """Use arbitrary ranks so that any other merge order produces different tokens."""
    monkeypatch.setattr(bpe, "LONGEST_SQL_WORD", longest_sql_word)
    rng = random.Random(1)
    merged = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(40)
    )
    vocabulary = bpe.Vocabulary.from_ranks(
        BYTE_VOCABULARY | {t: n for n, t in enumerate(merged, 256)}
    )
    rows = [(n, "".join(rng.choices("ab", k=rng.randint(1, 30)))) for n in range(300)]
    encoded_df = bpe.encode(made_up.documents(spark, rows), vocabulary)
    assert collect_multiset(encoded_df, "doc_id", "token_ids") == expected_token_ids(
        rows, vocabulary
    )


def test_packed_ids_are_little_endian(spark, vocabulary):
    docs_df = made_up.documents(spark, [(1, "Hello world"), (2, None)], 1)
    packed_df = bpe.round_trip(docs_df, vocabulary, packed=True).select(
        "doc_id", F.hex("token_ids")
    )
    assert dict(packed_df.collect()) == {1: "883C0000E3030000", 2: ""}


def test_decode_returns_null_for_invalid_token_ids(table):
    rows = [
        (1, [104, 105]),
        (2, []),
        (3, None),
        (4, [104, 999]),
        (5, [None]),
        (6, [255]),
    ]
    encoded_df = table("n int, token_ids array<int>", *rows)
    decoded_df = bpe.decode(
        encoded_df, bpe.Vocabulary.from_ranks(BYTE_VOCABULARY)
    ).orderBy("n")
    assert [row.decoded for row in decoded_df.collect()] == [
        b"hi",
        b"",
        None,
        None,
        None,
        b"\xff",
    ]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert bpe.round_trip(made_up.documents(spark, []), vocabulary).collect() == []


def test_vocabulary_requires_all_byte_tokens():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary.from_ranks({b"a": 0})
