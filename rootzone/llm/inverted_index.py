"""A positional inverted index for phrase and proximity search over a corpus.

The index is partitioned by document: a few megabytes of text form a *segment*, in which each term
has one sorted position list. This keeps lists short even for frequent terms, and the index can be
built without a shuffle. A search routes each phrase only to the segments that may contain it (see
``routing``), and fetches only the position lists that those phrases need.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    ceil,
    col,
    count,
    explode,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract_all,
    size,
    xxhash64,
)

from rootzone.llm.batches import (
    split_by_size,
    lengths_to_offsets,
    pack_binary,
    expand_ranges,
    rebatch_by_text_size,
    unpack_binary,
)
from rootzone.llm.bloom import apply_bloom_filter
from rootzone.llm.corpus import DOC_KEY_COLUMNS, document_key, lower_ascii, text_bytes
from rootzone.llm.routing import pack_routing_keys, route
from rootzone.llm.staging import stage, staged
from rootzone.llm.words import ALPHANUMERIC_TABLE, TokenizedTexts
from rootzone.operators.skew import join_group_totals

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

SEGMENT_BYTES = 2**23
PHRASES_PER_BLOCK = 100_000
CANDIDATES_AT_ONCE = 500_000

# The empty term is a sentinel placed before each document. Its row holds the segment metadata.
BOUNDARY = b""

_POSTINGS_SCHEMA = (
    "segment long, term binary, frequency long, gaps binary, clues binary,"
    " documents array<struct<doc_id long, id long, text_hash long, n_words long>>"
)
_MATCHES_SCHEMA = (
    "segment long, document long, label string, start long, stop long, exact boolean"
)
_TERM_STRIDE = 2**34


def extract_terms(text: Column) -> Column:
    """Extract runs of digits, ASCII letters and non-ASCII characters, lowercasing A to Z."""
    return regexp_extract_all(lower_ascii(text), lit(TERM_PATTERN), 0)


@dataclass(frozen=True)
class InvertedIndex:
    """Wrapper around a postings DataFrame, which can be saved and reloaded for later searches."""

    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame) -> "InvertedIndex":
        """Index every term of every row, and store the postings. A null text has no terms."""
        texts = docs.select(col("doc_id").cast("long"), *document_key(), text_bytes())
        return cls(stage(texts.mapInArrow(_index_partition, _POSTINGS_SCHEMA)))

    def documents(self) -> DataFrame:
        """Return each indexed row's ``segment``, local ``document`` index, id and ``n_words``."""
        segment_metadata = self.postings.filter(col("term") == lit(BOUNDARY))
        return segment_metadata.select(
            "segment", posexplode("documents").alias("document", "row")
        ).select("segment", col("document").cast("long"), "row.*")

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of ``phrases``, each given as a ``label`` and an array of ``terms``.

        A match is a minimal span of one ``document`` that contains the terms in order, with at most
        ``slop`` intervening words. It covers word positions ``start`` to ``stop`` (exclusive), and
        is ``exact`` if there are no intervening words. A phrase without terms matches nothing.
        """
        if slop < 0:
            raise ValueError(f"slop must not be negative, but is {slop}")
        return _search(self.postings, phrases, slop)


def _index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first_segment = TaskContext.get().partitionId() << 32
    for segment, batch in enumerate(
        rebatch_by_text_size(batches, SEGMENT_BYTES), first_segment
    ):
        yield _index_segment(segment, batch)


def _index_segment(segment: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    tokens = TokenizedTexts(batch["text"], ALPHANUMERIC_TABLE)
    terms = pa.concat_arrays([pa.array([BOUNDARY]), tokens.dictionary])
    term_ids = np.insert(tokens.codes + 1, tokens.bounds[:-1], 0).astype(np.int64)
    positions = (
        np.sort(term_ids * _TERM_STRIDE + np.arange(len(term_ids))) % _TERM_STRIDE
    )
    frequencies = np.bincount(term_ids)
    offsets = lengths_to_offsets(frequencies)
    gaps = np.diff(positions, prepend=0)
    gaps[offsets[:-1]] = positions[offsets[:-1]]

    documents = batch.select(["doc_id", *DOC_KEY_COLUMNS]).append_column(
        "n_words", pa.array(tokens.counts)
    )
    doc_list_offsets = np.append(0, np.full(len(terms), len(documents))).astype(
        np.int32
    )
    return pa.record_batch(
        {
            "segment": np.full(len(terms), segment),
            "term": terms,
            "frequency": frequencies,
            "gaps": pack_binary(gaps.astype("<u4"), offsets),
            "clues": pa.concat_arrays(
                [pack_routing_keys(tokens), pa.nulls(len(terms) - 1, pa.binary())]
            ),
            "documents": pa.ListArray.from_arrays(
                doc_list_offsets, documents.to_struct_array()
            ),
        }
    )


@staged
def _search(postings: DataFrame, phrases: DataFrame, slop: int) -> DataFrame:
    typed_phrases = phrases.select(
        col("label").cast("string"), col("terms").cast("array<binary>")
    )
    distinct_phrases = typed_phrases.filter(size("terms") > 0).distinct()
    phrases = stage(
        distinct_phrases.withColumn("phrase", monotonically_increasing_id())
    )
    routes = route(
        phrases, postings.filter(isnotnull("clues")).select("segment", "clues"), slop
    )
    block_counts = routes.groupBy("segment").agg(
        ceil(count("*") / PHRASES_PER_BLOCK).alias("blocks")
    )
    routed_phrases = stage(
        join_group_totals(routes, block_counts, ["segment"])
        .join(phrases, "phrase")
        .select(
            "segment",
            pmod(xxhash64("phrase"), "blocks").alias("block"),
            "label",
            "terms",
        )
    )
    exploded_term = explode(array_append("terms", lit(BOUNDARY))).alias("term")
    list_hash = xxhash64("segment", "term").alias("list_hash")
    required_hashes = stage(
        routed_phrases.select("segment", exploded_term).select(list_hash).distinct()
    )
    position_lists = apply_bloom_filter(
        postings.select("*", list_hash), required_hashes, "list_hash"
    )
    position_lists = position_lists.join(
        stage(routed_phrases.select("segment", "block").distinct()), "segment"
    )

    def search_segment(queries: pa.Table, segment_postings: pa.Table) -> pa.Table:
        return _matches(queries, segment_postings, slop)

    return (
        routed_phrases.groupBy("segment", "block")
        .cogroup(
            position_lists.select("segment", "block", "term", "gaps").groupBy(
                "segment", "block"
            )
        )
        .applyInArrow(search_segment, _MATCHES_SCHEMA)
    )


class _PositionLists:
    """The position lists of one segment, merged into one sorted array for binary search."""

    def __init__(self, segment_postings: pa.Table):
        gaps, offsets = unpack_binary(segment_postings["gaps"].combine_chunks(), "<u4")
        prefix_sums = lengths_to_offsets(gaps)
        self.sizes = np.diff(offsets)
        self._starts = offsets[:-1] + 1
        base_keys = (
            np.arange(len(segment_postings)) * _TERM_STRIDE - prefix_sums[offsets[:-1]]
        )
        keys = prefix_sums[1:] + np.repeat(base_keys, self.sizes)
        self._keys = np.concatenate(
            [[-_TERM_STRIDE], keys, [len(segment_postings) * _TERM_STRIDE]]
        )

    def of(self, terms: np.ndarray) -> np.ndarray:
        """Return the concatenated position lists of ``terms``."""
        return (
            self._keys[expand_ranges(self._starts[terms], self.sizes[terms])]
            % _TERM_STRIDE
        )

    def nearest(
        self, terms: np.ndarray, positions: np.ndarray, direction: int
    ) -> np.ndarray:
        """Find each term's nearest occurrence at or after (1), or at or before (-1), a position.

        Returns a far out-of-range sentinel where there is no such occurrence.
        """
        base_keys = terms * _TERM_STRIDE
        sentinel = _TERM_STRIDE // 2
        if direction > 0:
            indices = np.searchsorted(self._keys, base_keys + positions, side="left")
        else:
            indices = (
                np.searchsorted(self._keys, base_keys + positions, side="right") - 1
            )
        return np.clip(self._keys[indices] - base_keys, -sentinel, sentinel)

    def walk(
        self, phrases: np.ndarray, positions: np.ndarray, direction: int
    ) -> np.ndarray:
        """Greedily match each phrase's terms from a position and return the final position."""
        for terms in phrases.T[::direction]:
            positions = self.nearest(terms, positions, direction) + direction
        return positions - direction


def _matches(queries: pa.Table, segment_postings: pa.Table, slop: int) -> pa.Table:
    position_lists = _PositionLists(segment_postings)
    vocabulary = segment_postings["term"].combine_chunks()
    terms = queries["terms"].combine_chunks()
    term_ids = (
        pc.index_in(terms.flatten(), vocabulary)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    lengths = pc.list_value_length(terms).to_numpy()
    offsets = lengths_to_offsets(lengths)

    match_batches = [np.empty((0, 3), np.int64)]
    for length in np.unique(lengths):
        query_indices = np.flatnonzero(lengths == length)
        phrases = term_ids[offsets[query_indices, None] + np.arange(length)]
        has_all_terms = (phrases >= 0).all(axis=1)
        query_indices = query_indices[has_all_terms]
        phrases = phrases[has_all_terms]
        for chunk in split_by_size(
            position_lists.sizes[phrases].min(axis=1) * (slop + 1), CANDIDATES_AT_ONCE
        ):
            phrase_ids, first, last = _intersect_postings(
                position_lists, phrases[chunk], slop
            )
            match_batches.append(
                np.unique(
                    np.column_stack([query_indices[chunk][phrase_ids], first, last]),
                    axis=0,
                )
            )
    query_indices, first, last = np.concatenate(match_batches).T

    boundaries = position_lists.of(np.array([vocabulary.index(BOUNDARY).as_py()]))
    doc_indices = np.searchsorted(boundaries, last) - 1
    matches = {
        "segment": queries["segment"].take(query_indices),
        "document": doc_indices,
        "label": queries["label"].take(query_indices),
        "start": first - boundaries[doc_indices] - 1,
        "stop": last - boundaries[doc_indices],
        "exact": last - first + 1 == lengths[query_indices],
    }
    return pa.table(matches).filter(matches["start"] >= 0)


def _intersect_postings(
    position_lists: _PositionLists, phrases: np.ndarray, slop: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Match equal-length phrases, returning each match's phrase index, first and last position.

    Candidate starts are the positions of a phrase's rarest term minus its offset in the phrase.
    They are then filtered against the other terms' position lists, from rarest to most frequent.
    """
    offsets = np.argsort(position_lists.sizes[phrases], axis=1)
    terms_by_frequency = np.take_along_axis(phrases, offsets, axis=1)
    phrase_ids = np.repeat(
        np.arange(len(phrases)), position_lists.sizes[terms_by_frequency[:, 0]]
    )
    starts = position_lists.of(terms_by_frequency[:, 0]) - offsets[phrase_ids, 0]
    for rank in range(1, phrases.shape[1]):
        expected = starts + offsets[phrase_ids, rank]
        within_slop = (
            position_lists.nearest(
                terms_by_frequency[phrase_ids, rank], expected - slop, 1
            )
            <= expected + slop
        )
        phrase_ids = phrase_ids[within_slop]
        starts = starts[within_slop]

    phrase_ids = np.repeat(phrase_ids, slop + 1)
    starts = (starts[:, None] - np.arange(slop + 1)).ravel()
    last = position_lists.walk(phrases[phrase_ids], starts, 1)
    is_match = last - starts < phrases.shape[1] + slop
    phrase_ids = phrase_ids[is_match]
    last = last[is_match]
    return phrase_ids, position_lists.walk(phrases[phrase_ids], last, -1), last
