"""Route phrase queries to the index segments that may contain a match.

A *routing key* (the ``clue`` column) is a short hash of a term or a bigram. Each word inserted into
a phrase breaks at most one of its bigrams, so a segment can match only if the number of missing
bigrams is within the slop. This is checked in two phases. First, candidate segments are selected
by the phrase's rarest keys, using just enough keys that any match must contain at least one. The
candidates are then verified against all of the phrase's keys.

Hash collisions can only cause false positives, so no match is ever lost.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from rootzone.llm.batches import find_run_starts
from rootzone.llm.staging import stage, staged
from rootzone.llm.words import TokenizedTexts, hash_words, window_hashes
from rootzone.operators.skew import join_null_safe

ROUTING_KEY_BATCH_SIZE = 2**16


def pack_routing_keys(tokens: TokenizedTexts) -> pa.Array:
    """Pack a segment's keys into one value, delta-encoded and byte-shuffled for compression."""
    keys = np.sort(np.concatenate(_compute_routing_keys(tokens.hashes())))
    deltas = np.diff(keys[find_run_starts(keys)], prepend=0).astype("<u4")
    return pa.array([deltas.view(np.uint8).reshape(-1, 4).T.tobytes()])


@staged
def route(phrases: DataFrame, segments: DataFrame, slop: int) -> DataFrame:
    """Pair each ``phrase`` with each ``segment`` whose packed ``clues`` may match its ``terms``."""
    phrase_keys = stage(_phrase_routing_keys(phrases, slop))
    segment_keys = segments.mapInArrow(_unpack_routing_keys, "segment long, clue int")
    segment_keys = stage(
        segment_keys.join(
            stage(phrase_keys.select("clue").distinct()), "clue", "left_semi"
        )
    )

    rarity_window = Window.partitionBy("phrase").orderBy("count", desc("cost"), "clue")
    preceding_cost = F.sum("cost").over(
        rarity_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col("cost")
    keys_with_counts = join_null_safe(
        phrase_keys, stage(segment_keys.groupBy("clue").count()), ["clue"], "left"
    )
    rarest_keys = keys_with_counts.withColumn("spent", preceding_cost).filter(
        col("spent") <= slop
    )
    candidates = (
        rarest_keys.filter("count > 0")
        .join(segment_keys, "clue")
        .select("phrase", "segment")
        .distinct()
    )
    return (
        candidates.join(phrase_keys, "phrase")
        .join(
            segment_keys.withColumn("is_held", lit(True)), ["segment", "clue"], "left"
        )
        .groupBy("phrase", "segment")
        .agg(F.sum(when(col("is_held"), 0).otherwise(col("cost"))).alias("lacking"))
        .filter(col("lacking") <= slop)
        .drop("lacking")
    )


def _compute_routing_keys(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unigram and bigram routing keys for a sequence of term hashes."""
    return hashes.astype(np.uint32), (window_hashes(hashes, 2) >> np.uint64(32)).astype(
        np.uint32
    )


def _unpack_routing_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for segment, packed in zip(
            batch["segment"].to_numpy(), batch["clues"], strict=True
        ):
            deltas = (
                np.frombuffer(packed.as_py(), np.uint8)
                .reshape(4, -1)
                .T.ravel()
                .view("<u4")
            )
            keys = np.cumsum(deltas, dtype=np.uint32).view(np.int32)
            for start in range(0, len(keys), ROUTING_KEY_BATCH_SIZE):
                chunk = keys[start : start + ROUTING_KEY_BATCH_SIZE]
                yield pa.record_batch(
                    {"segment": np.full(len(chunk), segment), "clue": chunk}
                )


def _phrase_routing_keys(phrases: DataFrame, slop: int) -> DataFrame:
    """Return each phrase's routing keys, with the slop ``cost`` incurred if a key is missing.

    If the slop covers at least half of a phrase's bigrams, its unigrams are added as required keys.
    """

    def extract_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unigram_keys, bigram_keys = _compute_routing_keys(
                hash_words(batch["terms"].flatten().fill_null(b""))
            )
            rows = pc.list_parent_indices(batch["terms"]).to_numpy()
            is_same_phrase = rows[1:] == rows[:-1]
            is_short = np.bincount(rows)[rows] - 1 <= 2 * slop
            for phrase_indices, keys, cost in (
                (rows[1:][is_same_phrase], bigram_keys[is_same_phrase], 1),
                (rows[is_short], unigram_keys[is_short], slop + 1),
            ):
                key_columns = {
                    "clue": keys.view(np.int32),
                    "cost": np.full(len(keys), cost),
                }
                yield pa.record_batch(
                    {"phrase": batch["phrase"].take(phrase_indices), **key_columns}
                )

    schema = "phrase long, clue int, cost long"
    return phrases.select("phrase", "terms").mapInArrow(extract_keys, schema)
