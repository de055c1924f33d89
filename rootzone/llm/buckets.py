"""Skew-aware partitioning of text chunks, so no task gets every copy of a very common passage.

An oversized bucket is split by comparing each of its windows with the bucket's *consensus* text,
which is the most frequent word at each offset from the minimiser.

* A window that differs from the consensus goes to a sub-bucket, keyed by the position and word of
  the mismatch. Identical windows have the same mismatch, so they stay together.
* The other windows differ only in their offset, so each only needs comparing with the earliest
  window at that offset. They are salted, and those few earliest ones are replicated to every salt.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from rootzone.llm.batches import rebatch_by_text_size, unpack_binary, rebatch_by_key
from rootzone.llm.corpus import DOC_KEY_COLUMNS, select_keyed_texts
from rootzone.llm.staging import max_group_size, stage
from rootzone.llm.stretches import (
    NO_WORD,
    CHUNK_SCHEMA,
    WindowShape,
    build_keyed_batch,
    runs,
    shared_stretches,
)
from rootzone.llm.words import TokenizedTexts
from rootzone.operators.skew import join_null_safe

BUCKET_WORDS = 400_000
CONSENSUS_SAMPLE_SIZE = 32
# Target fill ratio of salted buckets. Leaves headroom for replicated rows and uneven hashing.
SALTED_LOAD_FACTOR = 0.25

SPANS_SCHEMA = "id long, text_hash long, start long, stop long, source_id long"
_CHUNK_COLUMNS = [*DOC_KEY_COLUMNS, "start", "lead", "echo", "text"]
_PARTS_SCHEMA = f"{CHUNK_SCHEMA}, text binary, bucket long, salts long, n_windows long, column long, word long"
_CONSENSUS = -1


def match_chunks(
    docs: DataFrame,
    shape: WindowShape,
    match_fn: Callable[[pa.RecordBatch, WindowShape], pa.RecordBatch],
) -> DataFrame:
    """Apply ``match_fn`` to batches of complete buckets of shared chunks and return its spans.

    Every window found in multiple documents shares a bucket with its earliest occurrence, at the
    same offset from the minimiser. A bucket holds at most about ``BUCKET_WORDS`` words.
    """
    chunks = shared_stretches(select_keyed_texts(docs), shape)
    max_bucket_size = max_group_size(chunks, BUCKET_WORDS // shape.columns)

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "bucket"):
            yield match_fn(batch, shape)

    return (
        _split_large_buckets(chunks, shape, max_bucket_size)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(match_partition, SPANS_SCHEMA)
    )


def to_document_spans(
    chunks: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    source_ids: np.ndarray,
) -> pa.RecordBatch:
    """Convert word ranges within the given ``rows`` of ``chunks`` to document-level spans.

    A window covers at least one period of repeating text, so a range and its repeats (``echo``)
    form one contiguous span.
    """
    offsets, repeat_lengths = (
        chunks[name].to_numpy()[rows] for name in ("start", "echo")
    )
    starts = offsets + starts
    stops = offsets + stops + repeat_lengths
    return build_keyed_batch(
        chunks, rows, start=starts, stop=stops, source_id=source_ids
    )


def _split_large_buckets(
    chunks: DataFrame, shape: WindowShape, max_bucket_size: int
) -> DataFrame:
    """Recursively split buckets with more than ``max_bucket_size`` chunks.

    The windows of a sub-bucket agree on at least one more word, so the recursion terminates.
    """
    num_salts = ceil(col("count") / (SALTED_LOAD_FACTOR * max_bucket_size)).alias(
        "salts"
    )
    bucket_sizes = chunks.groupBy("bucket").count()
    skewed_buckets = stage(
        bucket_sizes.filter(col("count") > max_bucket_size).select("bucket", num_salts)
    )
    if skewed_buckets.isEmpty():
        return chunks

    def split_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _split_at_mismatches(batch, shape)
            for batch in rebatch_by_text_size(batches)
        )

    consensus_texts = _find_consensus_texts(
        join_null_safe(chunks, skewed_buckets, ["bucket"], "left_semi"), shape
    )
    skewed_chunks = chunks.join(
        stage(consensus_texts.join(skewed_buckets, "bucket")), "bucket"
    )
    parts = stage(skewed_chunks.mapInArrow(split_chunks, _PARTS_SCHEMA).distinct())
    is_consensus = col("column") == _CONSENSUS
    sub_bucket = xxhash64("bucket", "column", "word")
    mismatched_parts = parts.filter(~is_consensus).select(
        *_CHUNK_COLUMNS, sub_bucket.alias("bucket")
    )
    return (
        chunks.join(skewed_buckets, "bucket", "left_anti")
        .unionByName(_salt_consensus_parts(parts.filter(is_consensus)))
        .unionByName(_split_large_buckets(mismatched_parts, shape, max_bucket_size))
    )


def _find_consensus_texts(chunks: DataFrame, shape: WindowShape) -> DataFrame:
    """Estimate each bucket's consensus text from a sample of its chunks.

    The choice of consensus does not affect the matches, so a small sample is enough.
    """

    def compute_consensus(sample: pa.Table) -> pa.Table:
        (batch,) = sample.combine_chunks().to_batches()
        words = TokenizedTexts(batch["text"])
        consensus = np.full(shape.columns, NO_WORD)
        for column, word_hashes in enumerate(
            shape.align(batch, words, words.hashes().view(np.int64)).T
        ):
            unique_hashes, counts = np.unique(word_hashes, return_counts=True)
            consensus[column] = unique_hashes[
                np.argmax(counts * (unique_hashes != NO_WORD))
            ]
        return pa.table(
            {"bucket": batch["bucket"][:1], "wording": [consensus.tobytes()]}
        )

    sample_window = Window.partitionBy("bucket").orderBy(
        xxhash64(*DOC_KEY_COLUMNS, "start")
    )
    sampled_chunks = chunks.withColumn(
        "drawn", row_number().over(sample_window)
    ).filter(col("drawn") <= CONSENSUS_SAMPLE_SIZE)
    return sampled_chunks.groupBy("bucket").applyInArrow(
        compute_consensus, "bucket long, wording binary"
    )


def _split_at_mismatches(batch: pa.RecordBatch, shape: WindowShape) -> pa.RecordBatch:
    """Split each chunk into at most three parts, by where its windows differ from the consensus."""
    words = TokenizedTexts(batch["text"])
    minimiser_column = shape.spacing - 1
    aligned_hashes = shape.align(batch, words, words.hashes().view(np.int64))
    is_mismatch = aligned_hashes != unpack_binary(batch["wording"], np.int64)[
        0
    ].reshape(aligned_hashes.shape)
    columns = np.arange(shape.columns)
    right = np.where(
        is_mismatch & (columns >= minimiser_column), columns, shape.columns
    ).min(axis=1)
    left = np.where(is_mismatch & (columns < minimiser_column), columns, -1).max(axis=1)

    window_starts = words.window_starts(shape.words)
    window_rows = words.text_of(window_starts)
    minimiser_offsets = (words.bounds[:-1] + batch["lead"].to_numpy())[
        window_rows
    ] - window_starts
    covers_mismatch = [
        right[window_rows] < minimiser_column - minimiser_offsets + shape.words,
        left[window_rows] >= minimiser_column - minimiser_offsets,
    ]
    mismatch_columns = np.select(
        covers_mismatch, [right[window_rows], left[window_rows]], _CONSENSUS
    )

    first, last = runs(window_rows * (shape.columns + 1) + mismatch_columns)
    rows = window_rows[first]
    texts = batch["text"].to_pylist()
    byte_ranges = words.byte_range(
        window_starts[first], window_starts[last] + shape.words - 1
    )
    return build_keyed_batch(
        batch,
        rows,
        start=batch["start"].to_numpy()[rows]
        + window_starts[first]
        - words.bounds[rows],
        lead=minimiser_offsets[first],
        echo=batch["echo"].take(rows),
        text=[
            texts[row][begin:end]
            for row, begin, end in zip(rows, *byte_ranges, strict=True)
        ],
        bucket=batch["bucket"].take(rows),
        salts=batch["salts"].take(rows),
        n_windows=last - first + 1,
        column=mismatch_columns[first],
        word=aligned_hashes[rows, mismatch_columns[first]],
    )


def _salt_consensus_parts(consensus_parts: DataFrame) -> DataFrame:
    """Salt the consensus parts, replicating the earliest part at each offset to every salt."""
    offsets = sequence(col("lead") - col("n_windows") + 1, "lead")
    replicated = (
        consensus_parts.groupBy("bucket", "salts", "lead", "n_windows")
        .agg(F.min(struct(*_CHUNK_COLUMNS)).alias("part"))
        .withColumn("offset", explode(offsets))
        .groupBy("bucket", "salts", "offset")
        .agg(F.min("part").alias("part"))
        .select("bucket", "salts", "part.*")
        .distinct()
        .withColumn("salt", explode(sequence(lit(0), col("salts") - 1)))
    )
    salted = consensus_parts.withColumn(
        "salt", pmod(xxhash64(*DOC_KEY_COLUMNS, "start"), "salts")
    )
    columns = [*_CHUNK_COLUMNS, xxhash64("bucket", "salt").alias("bucket")]
    return salted.select(columns).unionByName(replicated.select(columns))
