"""Data-parallel training of the window network on every word of a corpus.

Documents are sharded by content hash. Each shard trains a model replica with AdaGrad, and the
replicas' weights and optimizer state are merged to initialize the next round. The first round has
one small shard, and each later round has eight times as many shards of twice the size. The number
of rounds is therefore logarithmic in corpus size, and results do not depend on input partitioning.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit, pmod, spark_partition_id, xxhash64

from rootzone.llm.batches import pack_binary, unpack_binary
from rootzone.llm.staging import stage
from rootzone.llm.window_network import BOUNDARY_CODE, Digit, Weights, gradient
from rootzone.workspace import staging_scope

SEQUENCE_WORDS = 16
MAX_BATCH_GROWTH = 4
PARAMETERS_PER_ROW = 2**14
COPIES_PER_SUM = 256

_SUMS_SCHEMA = "part long, sums binary"


@dataclass(frozen=True)
class TrainingConfig:
    """Model and training hyperparameters. The context is ``radius`` words on each side.

    Each epoch masks every word of every document in turn. Its first round has a single shard of
    about ``first_shard_words`` words and uses ``batch_size`` words per update. The batch size then
    scales with the shard size, up to a factor of ``MAX_BATCH_GROWTH``.
    """

    radius: int = 2
    embedding_size: int = 8
    hidden_size: int = 16
    epochs: int = 1
    batch_size: int = 1024
    learning_rate: float = 0.1
    first_shard_words: int = 2**18
    seed: int = 0

    def __post_init__(self):
        sizes = (
            self.radius,
            self.embedding_size,
            self.hidden_size,
            self.first_shard_words,
        )
        if min(sizes) < 1 or self.batch_size < SEQUENCE_WORDS:
            raise ValueError(
                f"Sizes must be positive, and a batch needs {SEQUENCE_WORDS} words"
            )


def build_sequences(
    codes: np.ndarray, lengths: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack texts into boundary-padded sequences, and return them with each word's position."""
    positions = np.arange(len(codes)) + np.repeat(
        radius * np.arange(len(lengths)), lengths
    )
    n_sequences = (len(codes) + radius * len(lengths)) // SEQUENCE_WORDS + 1
    padded = np.full(n_sequences * SEQUENCE_WORDS + 2 * radius, BOUNDARY_CODE, np.int32)
    padded[positions + radius] = codes
    windows = np.lib.stride_tricks.sliding_window_view(
        padded, SEQUENCE_WORDS + 2 * radius
    )
    return windows[::SEQUENCE_WORDS], positions


def fit_network(
    encoded_docs: DataFrame,
    n_words: int,
    weights: Weights,
    tree: list[Digit],
    config: TrainingConfig,
) -> Weights:
    """Train on materialized, deduplicated rows with a content hash ``key`` and 16-bit ``codes``."""
    grad_squares = np.ones_like(weights.flat())
    for epoch in range(config.epochs):
        position = pmod(xxhash64("key", lit(config.seed + epoch)), lit(n_words))
        for offset, shard_words, n_shards in schedule_rounds(
            n_words, config.first_shard_words
        ):
            shard_id = floor((position - offset) / shard_words)
            shards = (
                encoded_docs.filter(shard_id.between(0, n_shards - 1))
                .repartitionById(n_shards, shard_id.cast("int"))
                .sortWithinPartitions("key")
            )
            growth = min(shard_words // config.first_shard_words, MAX_BATCH_GROWTH)
            round_config = replace(config, batch_size=growth * config.batch_size)
            updates = _train_replicas(shards, weights, grad_squares, tree, round_config)
            if (sums := _sum_replica_updates(updates, n_shards)) is not None:
                weighted_deltas, round_grad_squares = sums
                merged = weights.flat() + weighted_deltas / np.maximum(
                    round_grad_squares, np.float32(1e-30)
                )
                weights = weights.filled_with(merged)
                grad_squares = grad_squares + round_grad_squares / n_shards
    return weights


def schedule_rounds(
    n_words: int, first_shard_words: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the word offset, words per shard and number of shards for each training round."""
    offset = 0
    for round_index in count():
        if offset >= n_words:
            return
        shard_words = first_shard_words * 2**round_index
        n_shards = min(8**round_index, math.ceil((n_words - offset) / shard_words))
        yield offset, shard_words, n_shards
        offset += shard_words * n_shards


def _train_replicas(
    shards: DataFrame,
    start: Weights,
    grad_squares: np.ndarray,
    tree: list[Digit],
    config: TrainingConfig,
) -> DataFrame:
    """Train one replica per shard and return its weighted parameter deltas and merge weights.

    A merge weight is the sum of squared gradients, so a shard does not affect words it never saw.
    """

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat_params = start.flat()
        local_grad_squares = np.zeros_like(grad_squares)
        weights, *optimizer_state = map(
            start.filled_with, (flat_params, grad_squares, local_grad_squares)
        )
        for sequences in _iter_minibatches(batches, config):
            embedding_rows, grads = gradient(weights, tree, sequences)
            for param, prior_sq, local_sq, grad in zip(
                weights, *optimizer_state, grads, strict=True
            ):
                rows = (
                    embedding_rows if grad is grads.embedding else np.arange(len(param))
                )
                local_sq[rows] = total = local_sq.take(rows, axis=0) + grad * grad
                step = (
                    config.learning_rate
                    * grad
                    / np.sqrt(total + prior_sq.take(rows, axis=0))
                )
                param[rows] = param.take(rows, axis=0) - step
        sums = np.column_stack(
            [(flat_params - start.flat()) * local_grad_squares, local_grad_squares]
        ).ravel()
        offsets = np.append(np.arange(0, len(sums), 2 * PARAMETERS_PER_ROW), len(sums))
        yield pa.record_batch(
            {"part": np.arange(len(offsets) - 1), "sums": pack_binary(sums, offsets)}
        )

    updates = shards.mapInArrow(train_shard, _SUMS_SCHEMA)
    return updates.withColumn("copy", spark_partition_id().cast("long"))


def _iter_minibatches(
    batches: Iterator[pa.RecordBatch], config: TrainingConfig
) -> Iterator[np.ndarray]:
    """Yield shuffled minibatches of sequences, one per optimizer step."""
    rng = np.random.default_rng(config.seed)
    for batch in batches:
        codes, offsets = unpack_binary(batch["codes"], "<u2")
        sequences, _ = build_sequences(codes, np.diff(offsets), config.radius)
        order = rng.permutation(len(sequences))
        minibatch_size = config.batch_size // SEQUENCE_WORDS
        for start in range(0, len(sequences), minibatch_size):
            yield sequences[order[start : start + minibatch_size]].astype(np.intp)


def _sum_replica_updates(updates: DataFrame, n_replicas: int) -> np.ndarray | None:
    """Tree-aggregate the weighted deltas and merge weights, in fixed order with bounded fan-in."""

    def sum_group(group: pa.Table) -> pa.Table:
        values, offsets = unpack_binary(
            group.sort_by("copy")["sums"].combine_chunks(), np.float32
        )
        sums = pack_binary(values.reshape(len(group), -1).sum(axis=0), offsets[:2])
        return pa.table(
            {"part": group["part"][:1], "sums": sums, "copy": group["group"][:1]}
        )

    while n_replicas > 1:
        grouped = updates.withColumn("group", floor(col("copy") / COPIES_PER_SUM))
        updates = grouped.groupBy("part", "group").applyInArrow(
            sum_group, f"{_SUMS_SCHEMA}, copy long"
        )
        n_replicas = math.ceil(n_replicas / COPIES_PER_SUM)
    with staging_scope():
        parts = stage(updates).toArrow().sort_by("part")["sums"].combine_chunks()
    return unpack_binary(parts, np.float32)[0].reshape(-1, 2).T if len(parts) else None
