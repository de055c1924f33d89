"""Find candidate text chunks for cross-document substring deduplication.

A window's *minimizer* is the short word n-gram inside it with the smallest hash
(Roberts et al., 2004). It depends only on the window's content, so identical windows have the same
minimizer at the same offset. Consecutive windows usually share a minimizer, and the text they cover
is a *chunk* (or *stretch*). A chunk can contain a duplicate only if its minimizer occurs in at
least two documents, so only those chunks are shuffled.

Periodic text produces a new minimizer in every period. The resulting chunks are identical, so only
the first is kept, and its ``echo`` column records how many more words the repetition continues for.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    floor,
    inline,
    struct,
    substring,
    transform,
)

from rootzone.llm.batches import find_run_starts, expand_ranges, rebatch_by_text_size
from rootzone.llm.corpus import DOC_KEY_COLUMNS, let
from rootzone.llm.staging import stage, staged
from rootzone.llm.words import TokenizedTexts, window_hashes

MAX_SPACING = 32
MAX_WINDOW_WORDS = 10_000
PAGE_WORDS = 2**15
NO_WORD = -1

CHUNK_SCHEMA = "id long, text_hash long, start long, lead long, echo long"


@dataclass(frozen=True)
class WindowShape:
    """Dimensions of a window of ``words`` words with ``spacing`` candidate minimizer positions."""

    words: int

    def __post_init__(self):
        if not 1 <= self.words <= MAX_WINDOW_WORDS:
            raise ValueError(
                f"A window has 1 to {MAX_WINDOW_WORDS} words, not {self.words}"
            )

    @property
    def spacing(self) -> int:
        """Maximum windows per chunk. A third of the window is reserved for the minimizer."""
        return min(MAX_SPACING, self.words - self.words // 3)

    @property
    def columns(self) -> int:
        """Maximum words per chunk."""
        return self.spacing - 1 + self.words

    def align(
        self, chunks: pa.RecordBatch, tokens: TokenizedTexts, values: np.ndarray
    ) -> np.ndarray:
        """Arrange word ``values`` in one row per chunk, minimizers at column ``spacing - 1``."""
        aligned = np.full((len(chunks), self.columns), NO_WORD, values.dtype)
        rows = np.repeat(np.arange(len(chunks)), tokens.counts)
        aligned[
            rows,
            expand_ranges(self.spacing - 1 - chunks["lead"].to_numpy(), tokens.counts),
        ] = values
        return aligned


@staged
def shared_stretches(texts: DataFrame, shape: WindowShape) -> DataFrame:
    """Return the chunks whose minimizer occurs under multiple ids, with its hash as ``bucket``.

    Each row has the document's ``id`` and ``text_hash``, the chunk ``text``, its first word index
    (``start``), the minimizer's word offset (``lead``), and the repetition length (``echo``).
    """

    def extract_chunks(text: Column) -> Column:
        return transform(
            "places",
            lambda chunk: chunk.dropFields("begin", "end").withField(
                "text",
                substring(text, chunk["begin"] + 1, chunk["end"] - chunk["begin"]),
            ),
        )

    pages = texts.join(_find_shared_chunk_positions(texts, shape), DOC_KEY_COLUMNS)
    return pages.select(*DOC_KEY_COLUMNS, inline(let(col("text"), extract_chunks)))


@staged
def _find_shared_chunk_positions(texts: DataFrame, shape: WindowShape) -> DataFrame:
    """Return the positions of shared chunks, collected into one array per document page."""

    def locate_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_chunk_positions(batch, shape)
            for batch in rebatch_by_text_size(batches)
        )

    positions = stage(
        texts.mapInArrow(
            locate_chunks, f"{CHUNK_SCHEMA}, bucket long, begin long, end long"
        )
    )
    buckets = positions.groupBy("bucket").agg(
        (F.min("id") < F.max("id")).alias("shared")
    )
    return (
        positions.join(
            stage(buckets.filter("shared").select("bucket")), "bucket", "left_semi"
        )
        .groupBy(*DOC_KEY_COLUMNS, floor(col("start") / PAGE_WORDS).alias("page"))
        .agg(
            collect_set(struct(*positions.drop(*DOC_KEY_COLUMNS).columns)).alias(
                "places"
            )
        )
    )


def _find_chunk_positions(batch: pa.RecordBatch, shape: WindowShape) -> pa.RecordBatch:
    tokens = TokenizedTexts(batch["text"])
    window_starts = tokens.window_starts(shape.words)
    hashes = window_hashes(tokens.hashes(), shape.words - shape.spacing + 1)
    min_indices = _sliding_argmin(hashes, shape.spacing)
    first, last = (
        window_starts[indices] for indices in runs(min_indices[window_starts])
    )
    originals, last_repeats = runs(
        np.cumsum(~_flag_consecutive_repeats(tokens, first, last, shape.words))
    )
    repeat_lengths = first[last_repeats] - first[originals]
    first, last = first[originals], last[originals]
    rows = tokens.text_of(first)
    minimizers = min_indices[first]
    begin, end = tokens.byte_range(first, last + shape.words - 1)
    return build_keyed_batch(
        batch,
        rows,
        start=first - tokens.bounds[rows],
        lead=minimizers - first,
        echo=repeat_lengths,
        bucket=hashes[minimizers].view(np.int64),
        begin=begin,
        end=end,
    )


def _flag_consecutive_repeats(
    tokens: TokenizedTexts, first: np.ndarray, last: np.ndarray, width: int
) -> np.ndarray:
    """Flag each run of windows that immediately follows a run with identical words."""
    codes, periods = tokens.codes, last - first + 1
    is_repeat = np.zeros(len(first), bool)
    is_repeat[1:] = (first[1:] == last[:-1] + 1) & (periods[1:] == periods[:-1])
    is_repeat[1:] &= tokens.text_of(first[1:]) == tokens.text_of(first[:-1])
    for probe in (first, first + width // 2, last + width - 1):
        is_repeat[1:] &= codes[probe[1:]] == codes[probe[:-1]]
    for period in np.unique(periods[is_repeat]):
        mismatches = np.flatnonzero(codes[period:] != codes[:-period]) + period
        candidates = np.flatnonzero(is_repeat & (periods == period))
        lo, hi = np.searchsorted(
            mismatches, [first[candidates], last[candidates] + width]
        )
        is_repeat[candidates] = lo == hi
    return is_repeat


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each window of ``width`` hashes, comparing only the high 32 bits."""
    index_mask = np.uint64(2**32 - 1)
    packed = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        packed = np.minimum(packed[:-step], packed[step:])
        covered += step
    return (packed & index_mask).astype(np.int64)


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of equal ``values``."""
    starts = find_run_starts(values)
    return starts, np.append(starts, len(values))[1:] - 1


def build_keyed_batch(
    batch: pa.RecordBatch, rows: np.ndarray, **columns
) -> pa.RecordBatch:
    """Build a batch with the document keys of the given ``rows``, followed by ``columns``."""
    return pa.record_batch(
        {name: batch[name].take(rows) for name in DOC_KEY_COLUMNS} | columns
    )
