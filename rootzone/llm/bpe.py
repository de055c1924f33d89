"""Byte-level byte-pair encoding and decoding, run as DuckDB queries inside each Spark partition.

No shuffle is needed. Each task splits its texts into words and encodes each distinct word once.
"""

import base64
import heapq
import os
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from rootzone.files import read_text
from rootzone.llm.batches import (
    split_by_size,
    lengths_to_offsets,
    pack_binary,
    expand_ranges,
    split_text_ranges,
    unpack_binary,
)
from rootzone.llm.corpus import text_bytes, with_struct_fields

# The published pre-tokenization pattern for these vocabularies, which splits a text into words.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

# Code points that became letters or numbers after Unicode 16.0. tiktoken still splits them as
# symbols, so we do the same, regardless of how the regex package classifies them.
RECENT_CHARACTERS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_RECENT_CHAR_CLASS = (
    "["
    + regex.sub(r"\s*(\w+)\s*", lambda m: chr(int(m[1], 16)), RECENT_CHARACTERS)
    + "]"
)

MAX_VOCABULARY = 1_000_000
ENCODE_BYTES = 2**21
MERGE_BATCH_BYTES = 2**17
DECODE_BATCH_TOKENS = 2**17
REMEMBERED_BYTES = 2**25
LONGEST_SQL_WORD = 255

# Each row is one token of a word: its byte range, its id and the next token's id. Each iteration
# picks every word's lowest-rank pair, drops the left row and extends the right one to cover both.
# Rank, start and stop are packed into one integer, so min() gives the leftmost lowest-rank pair.
MERGE_PAIRS_SQL = """
    WITH RECURSIVE tokens (word, start, stop, token, follower, done) AS (
        SELECT word, start, start + 1, token, follower, false FROM word_bytes
        UNION ALL
        SELECT t.word,
               CASE WHEN t.start = best.stop THEN best.start ELSE t.start END,
               t.stop,
               CASE WHEN t.start = best.stop THEN best.rank ELSE t.token END,
               CASE WHEN t.stop = best.start THEN best.rank ELSE t.follower END,
               best.word IS NULL
        FROM tokens AS t
        LEFT JOIN (
            SELECT word,
                   min(rank::BIGINT * 65536 + start * 256 + stop) AS packed,
                   (packed >> 16)::INTEGER AS rank,
                   (packed >> 8 & 255)::INTEGER AS start,
                   (packed & 255)::INTEGER AS stop
            FROM tokens JOIN merges USING (token, follower)
            GROUP BY word
        ) AS best ON t.word = best.word
        WHERE NOT t.done AND t.start IS DISTINCT FROM best.start
    )
    SELECT word, token FROM tokens WHERE done ORDER BY word, start
"""

DECODE_TOKENS_SQL = """
    SELECT sequence, unhex(string_agg(spelling, '' ORDER BY place)) AS bytes, count(*) AS n_tokens
    FROM sequences JOIN spellings USING (token)
    GROUP BY sequence
"""


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: ``tokens`` with their bytes, pair ``merges``, and a split ``pattern``."""

    tokens: pa.Table
    merges: pa.Table
    pattern: str

    @classmethod
    def from_ranks(
        cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Build a vocabulary. A token's rank is both its id and merge priority, lowest first."""
        if len(ranks) > MAX_VOCABULARY or any(
            bytes([byte]) not in ranks for byte in range(256)
        ):
            raise ValueError(
                f"A vocabulary has all 256 bytes, and up to {MAX_VOCABULARY} tokens"
            )
        merges = [
            (ranks[token[:i]], ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        tokens = pa.table(
            {"bytes": list(ranks), "token": pa.array(ranks.values(), pa.int32())}
        )
        columns = list(np.array(merges, np.int32).reshape(-1, 3).T)
        return cls(tokens, pa.table(columns, ["token", "follower", "rank"]), pattern)


def load_vocabulary(
    spark: SparkSession, path: str | None = None, pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Load a file with a base64 token and its rank on each line. Executors never open it.

    ``path`` defaults to the 50,000-token vocabulary in the local directory ``TOKENIZER_DIR``.
    """
    path = (
        path or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_RANKS}"
    )
    lines = (line.split() for line in read_text(spark, path).splitlines() if line)
    return Vocabulary.from_ranks(
        {base64.b64decode(t): int(rank) for t, rank in lines}, pattern
    )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids``, without special tokens. Null or empty text gives an empty array.

    Invalid UTF-8 bytes are encoded as the replacement character.
    """

    @arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with closing(_Codec(vocabulary)) as codec:
            yield from codec.encode_all(batches)

    return docs.withColumn("token_ids", encode_udf(text_bytes()))


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the ``decoded`` bytes of ``token_ids``, or null for a null array or an unknown id."""

    @arrow_udf("binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with closing(_Codec(vocabulary)) as codec:
            yield from map(codec.decode, batches)

    return encoded.withColumn(
        "decoded", decode_udf(col("token_ids").cast("array<int>"))
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode` in a single pass over the texts.

    With ``packed``, ``token_ids`` is a binary column of little-endian 32-bit integers, which
    training code can memory-map directly.
    """
    fields = ["token_ids", "decoded"]

    @arrow_udf(f"token_ids {'binary' if packed else 'array<int>'}, decoded binary")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with closing(_Codec(vocabulary)) as codec:
            for ids in codec.encode_all(batches):
                output_ids = (
                    pack_binary(ids.values.to_numpy(), ids.offsets.to_numpy())
                    if packed
                    else ids
                )
                yield pa.StructArray.from_arrays(
                    [output_ids, codec.decode(ids)], fields
                )

    return with_struct_fields(docs, round_trip_udf(text_bytes()), *fields)


class _Codec:
    """Per-task encoder and decoder, with an in-process database and a cache of encoded words."""

    def __init__(self, vocabulary: Vocabulary):
        self._pattern = regex.compile(vocabulary.pattern)
        self._db = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._db.from_arrow(vocabulary.merges).create("merges")
        self._db.from_arrow(vocabulary.tokens).select(
            "token, hex(bytes) AS spelling"
        ).create("spellings")
        self._spellings = vocabulary.tokens["bytes"].combine_chunks()
        self._tokens = vocabulary.tokens["token"].to_numpy()
        single_bytes = pack_binary(np.arange(256, dtype=np.uint8), np.arange(257))
        self._byte_tokens = self._tokens[
            pc.index_in(single_bytes, self._spellings).to_numpy()
        ]
        self._ranks: dict[bytes, int] = {}
        self._forget()

    def close(self) -> None:
        self._db.close()

    def encode_all(self, batches: Iterator[pa.Array]) -> Iterator[pa.ListArray]:
        for texts in batches:
            for rows in split_text_ranges(texts, ENCODE_BYTES):
                yield self._encode(texts[rows])

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        lengths = pc.list_value_length(sequences).fill_null(0).to_numpy()
        ranges = split_by_size(lengths, DECODE_BATCH_TOKENS)
        chunks = [self._decode(sequences[rows], lengths[rows]) for rows in ranges]
        return pa.chunked_array(chunks, pa.binary()).combine_chunks()

    def _forget(self) -> None:
        """Reset the cache to the words that are single tokens, which are never split."""
        self._words = self._spellings
        self._word_ids = _to_list_array(
            self._tokens, np.ones(len(self._tokens), np.int64)
        )

    def _remember(self, words: pa.Array, ids: pa.ListArray) -> None:
        self._words = pa.concat_arrays([self._words, words])
        self._word_ids = pa.concat_arrays([self._word_ids, ids])

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        has_recent_chars = pc.match_substring_regex(
            texts.cast(pa.binary()).view(pa.string()), _RECENT_CHAR_CLASS
        )
        word_lists = list(
            map(self._split, texts.to_pylist(), has_recent_chars.to_pylist())
        )
        word_lists = pa.array(word_lists, pa.list_(pa.binary()))
        words = word_lists.values.dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(word_lists.offsets), ids.values
        )

    def _split(self, data: bytes, has_recent_chars: bool) -> list[str]:
        text = data.decode(errors="replace")
        if not has_recent_chars:
            return self._pattern.findall(text)
        matches = self._pattern.finditer(
            regex.sub(_RECENT_CHAR_CLASS, "\N{REPLACEMENT CHARACTER}", text)
        )
        return [text[slice(*match.span())] for match in matches]

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct ``words``, encoding and caching any cache misses."""
        if self._words.nbytes + self._word_ids.nbytes > REMEMBERED_BYTES:
            self._forget()
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )

        lengths = pc.binary_length(words).to_numpy()
        short_misses = np.flatnonzero(
            (cache_indices < 0) & (lengths <= LONGEST_SQL_WORD)
        )
        long_misses = np.flatnonzero((cache_indices < 0) & (lengths > LONGEST_SQL_WORD))
        sql_batches = [
            (short_misses[r], self._contract)
            for r in split_by_size(lengths[short_misses], MERGE_BATCH_BYTES)
        ]
        for misses, merge_fn in [*sql_batches, (long_misses, self._contract_long)]:
            if len(misses):
                cache_indices[misses] = len(self._words) + np.arange(len(misses))
                self._remember(words.take(misses), merge_fn(words.take(misses)))
        return self._word_ids.take(cache_indices)

    def _contract(self, words: pa.Array) -> pa.ListArray:
        data, offsets = unpack_binary(words, "u1")
        lengths = np.diff(offsets)
        tokens = self._byte_tokens[data]
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - 1] = -1
        word_bytes = {
            "word": np.repeat(np.arange(len(words), dtype=np.int32), lengths),
            "start": expand_ranges(np.zeros_like(lengths), lengths).astype(np.int32),
            "token": tokens,
            "follower": next_tokens,
        }
        merged = self._query(MERGE_PAIRS_SQL, "word_bytes", word_bytes)
        return _to_list_array(
            merged["token"].to_numpy(), np.bincount(merged["word"].to_numpy())
        )

    def _contract_long(self, words: pa.Array) -> pa.ListArray:
        """Encode very long words with a heap, as the query's rescan for each merge is too slow."""
        if not self._ranks:
            self._ranks = dict(
                zip(self._spellings.to_pylist(), self._tokens.tolist(), strict=True)
            )
        ids = [_merge_pairs_with_heap(word, self._ranks) for word in words.to_pylist()]
        return pa.array(ids, pa.list_(pa.int32()))

    def _decode(self, sequences: pa.ListArray, lengths: np.ndarray) -> pa.Array:
        sequence_ids = np.arange(len(sequences), dtype=np.int32)
        tokens = sequences.flatten()
        columns = {
            "sequence": np.repeat(sequence_ids, lengths),
            "place": np.arange(len(tokens), dtype=np.int32),
            "token": tokens,
        }
        result = self._query(DECODE_TOKENS_SQL, "sequences", columns)
        result = result.take(
            pc.index_in(sequence_ids, result["sequence"].combine_chunks())
        )
        is_complete = pc.equal(
            result["n_tokens"].fill_null(0), pc.list_value_length(sequences)
        )
        decoded = result["bytes"].cast(pa.binary()).fill_null(b"")
        return pc.if_else(is_complete, decoded, None).combine_chunks()

    def _query(self, statement: str, name: str, columns: dict) -> pa.Table:
        self._db.register(name, pa.table(columns))
        return pa.table(self._db.sql(statement))


def _to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def _merge_pairs_with_heap(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Apply merges in the same order as ``MERGE_PAIRS_SQL``, using a heap of candidate pairs."""
    stop_by_start = {start: start + 1 for start in range(len(word))}
    start_by_stop = {stop: start for start, stop in stop_by_start.items()}
    heap: list[tuple[int, int, int, int]] = []

    def push_pair(middle: int) -> None:
        if middle in start_by_stop and middle in stop_by_start:
            start = start_by_stop[middle]
            stop = stop_by_start[middle]
            if (rank := ranks.get(word[start:stop])) is not None:
                heapq.heappush(heap, (rank, start, middle, stop))

    for middle in range(1, len(word)):
        push_pair(middle)
    while heap:
        _, start, middle, stop = heapq.heappop(heap)
        if stop_by_start.get(start) == middle and stop_by_start.get(middle) == stop:
            del stop_by_start[middle], start_by_stop[middle]
            stop_by_start[start], start_by_stop[stop] = stop, start
            push_pair(start)
            push_pair(stop)
    return [ranks[word[start:stop]] for start, stop in stop_by_start.items()]
