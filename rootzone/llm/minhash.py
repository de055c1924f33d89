"""b-bit MinHash signatures (Li and König, 2010) and their multi-index (Norouzi et al., 2012)."""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, lit, posexplode, substring, xxhash64

from rootzone.llm.batches import lengths_to_offsets, find_run_starts
from rootzone.llm.words import LOWERCASE_TABLE, TokenizedTexts, window_hashes

SHINGLE_BATCH_SIZE = 1024
PRUNE_STD_DEVIATIONS = 6.5


@dataclass(frozen=True)
class MinHash:
    """Configuration for near-duplicate detection and for building and indexing signatures.

    Texts are near duplicates if their shingle sets have a Jaccard similarity of at least
    ``similarity``. A signature has ``chunks`` chunks of ``chunk_values`` values, with ``bits`` bits
    each. Two signatures collide in the index, forming a candidate pair, if any chunk differs in at
    most ``chunk_errors`` values.
    """

    shingle_words: int = 5
    similarity: float = 0.75
    bits: int = 16
    chunks: int = 24
    chunk_values: int = 7
    chunk_errors: int = 1
    seed: int = 0

    def __post_init__(self):
        if self.bits not in (8, 16, 32):
            raise ValueError(f"bits must be 8, 16 or 32, not {self.bits}")
        if not 0 < self.similarity <= 1 or min(self.shingle_words, self.chunks) < 1:
            raise ValueError(
                "similarity must lie in (0, 1], and the counts must be positive"
            )
        if not 0 <= self.chunk_errors < self.chunk_values:
            raise ValueError("A chunk must have more values than allowed errors")
        if self.radius < (1 - self.similarity) * self.length:
            raise ValueError(
                "This similarity needs shorter chunks or more chunk_errors"
            )

    @property
    def length(self) -> int:
        """The number of values in a signature."""
        return self.chunks * self.chunk_values

    @property
    def dtype(self) -> str:
        """The NumPy dtype of the signature values."""
        return f"<u{self.bits // 8}"

    @property
    def threshold(self) -> Fraction:
        """The similarity threshold as an exact fraction."""
        return Fraction(self.similarity).limit_denominator(10_000)

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which signatures are guaranteed to collide.

        By the pigeonhole principle, at least one chunk then has at most ``chunk_errors`` errors.
        """
        return self.chunks * (self.chunk_errors + 1) - 1

    @property
    def hopeless_distance(self) -> int:
        """The Hamming distance above which a candidate pair is pruned without verification."""
        mean = (1 - self.similarity) * self.length
        margin = PRUNE_STD_DEVIATIONS * math.sqrt(mean * self.similarity)
        return max(self.radius, math.ceil(mean + margin))

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two texts with this similarity share no index bucket."""
        size = self.chunk_values
        chunk_collision_prob = sum(
            math.comb(size, errors)
            * (1 - similarity) ** errors
            * similarity ** (size - errors)
            for errors in range(self.chunk_errors + 1)
        )
        return (1 - chunk_collision_prob) ** self.chunks


def build_index_entries(signatures: DataFrame, config: MinHash) -> DataFrame:
    """Return a (``node``, ``bucket``) row per signature chunk and choice of error positions."""
    value_bytes = config.bits // 8
    chunk_bytes = value_bytes * config.chunk_values
    chunks = [
        substring("signature", chunk_index * chunk_bytes + 1, chunk_bytes)
        for chunk_index in range(config.chunks)
    ]
    values = [
        substring("chunk", n * value_bytes + 1, value_bytes)
        for n in range(config.chunk_values)
    ]
    subsets = combinations(values, config.chunk_values - config.chunk_errors)
    buckets = [xxhash64("number", lit(n), *subset) for n, subset in enumerate(subsets)]
    return signatures.select(
        "node", posexplode(array(chunks)).alias("number", "chunk")
    ).select("node", explode(array(buckets)).alias("bucket"))


def compute_shingle_sets(texts: pa.Array, config: MinHash) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes. A short text is one shingle."""
    tokens = TokenizedTexts(texts, LOWERCASE_TABLE)
    width = config.shingle_words
    hashes = tokens.hashes()
    shingles = window_hashes(hashes, width)

    def get_shingle_set(start: int, stop: int) -> np.ndarray:
        if stop - start < width:
            return window_hashes(hashes[start:stop], stop - start) + np.uint64(
                stop - start
            )
        sorted_shingles = np.sort(shingles[start : stop - width + 1])
        return sorted_shingles[find_run_starts(sorted_shingles)]

    return [
        get_shingle_set(start, stop) for start, stop in pairwise(tokens.bounds.tolist())
    ]


def compute_signatures(shingle_sets: list[np.ndarray], config: MinHash) -> np.ndarray:
    """Compute each set's signature: the low bits of its minimum hash under each permutation."""
    rng = np.random.default_rng(config.seed)
    multipliers = rng.integers(0, 2**32, config.length, np.uint32) | 1
    min_hashes = np.full((len(shingle_sets), config.length), 2**32 - 1, np.uint32)
    for row, shingles in zip(min_hashes, shingle_sets, strict=True):
        hashes = (shingles >> np.uint64(32)).astype(np.uint32)
        for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
            permuted = hashes[start : start + SHINGLE_BATCH_SIZE, None] * multipliers
            np.minimum(row, permuted.min(axis=0), out=row)
    return min_hashes.astype(config.dtype)


def merge_linked_labels(
    labels: np.ndarray,
    signatures: np.ndarray,
    shingle_sets: list[np.ndarray],
    config: MinHash,
) -> np.ndarray:
    """Return the minimum label in each text's connected component, for a small group of texts.

    Edges are verified near-duplicate pairs. Texts that already share a label are never compared.
    The exact Jaccard check is also skipped if the signature distance exceeds the pruning threshold,
    or if the parity bitmaps prove that too many shingles differ.
    """
    labels = labels.copy()
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    numerator, denominator = config.threshold.as_integer_ratio()
    bitmaps = _parity_bitmaps(shingle_sets, int(sizes.mean()))
    max_distance = config.hopeless_distance
    for row, row_shingles in enumerate(shingle_sets[:-1]):
        candidates = row + 1 + np.flatnonzero(labels[row + 1 :] != labels[row])
        differing_bits = np.bitwise_count(bitmaps[candidates] ^ bitmaps[row]).sum(
            axis=1, dtype=np.int64
        )
        candidates = candidates[
            differing_bits * (denominator + numerator)
            <= (sizes[row] + sizes[candidates]) * (denominator - numerator)
        ]
        candidates = candidates[
            (signatures[candidates] != signatures[row]).sum(axis=1) <= max_distance
        ]
        if not len(candidates):
            continue
        candidate_shingles = np.concatenate(
            [shingle_sets[candidate] for candidate in candidates]
        )
        is_shared = (
            row_shingles.take(
                np.searchsorted(row_shingles, candidate_shingles), mode="clip"
            )
            == candidate_shingles
        )
        intersection_sizes = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        union_sizes = sizes[row] + sizes[candidates] - intersection_sizes
        matches = candidates[
            intersection_sizes * denominator >= union_sizes * numerator
        ]
        if len(matches):
            labels_to_merge = np.append(labels[matches], labels[row])
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return labels


def _parity_bitmaps(shingle_sets: list[np.ndarray], mean_size: int) -> np.ndarray:
    """Build a parity bitmap for each shingle set.

    Each shingle flips one bit, so the Hamming distance between two bitmaps is a lower bound on the
    number of shingles that differ.
    """
    n_bits = 64 * (mean_size // 16 + 1)
    flip_counts = (
        np.bincount((shingles % n_bits).astype(np.int64), minlength=n_bits)
        for shingles in shingle_sets
    )
    return np.array([np.packbits(counts & 1) for counts in flip_counts]).view(np.uint64)
