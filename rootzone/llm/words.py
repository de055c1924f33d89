"""Splitting a batch of texts into words, and hashing runs of words, inside a task."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from rootzone.llm.batches import pack_binary, expand_ranges, unpack_binary

SPACE = ord(" ")

# Byte translations that turn every separator into a space, and may put A to Z in lower case.
CASE_SENSITIVE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWERCASE_TABLE = CASE_SENSITIVE_TABLE.lower()
ALPHANUMERIC_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else SPACE for b in LOWERCASE_TABLE
)

# Odd multipliers with well-mixed bits, as published with the SplitMix64 generator.
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


class TokenizedTexts:
    """The words of some texts, numbered through from the first text to the last.

    Text ``i`` has the ``counts[i]`` words from ``bounds[i]`` on. Equal words have equal ``codes``,
    which point into ``dictionary``.
    """

    def __init__(self, texts: pa.Array, translation: bytes = CASE_SENSITIVE_TABLE):
        data, offsets = unpack_binary(texts, "u1")
        separated = np.insert(data, offsets[1:], SPACE).tobytes()
        self._data = np.frombuffer(separated.translate(translation), np.uint8)
        self._text_starts = offsets + np.arange(len(offsets))
        self._edges = np.flatnonzero(np.diff(self._data != SPACE, prepend=False))
        self.bounds = np.searchsorted(self._edges, self._text_starts) // 2
        self.counts = np.diff(self.bounds)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        words_and_gaps = pack_binary(
            self._data, np.append(self._edges, len(self._data))
        )
        return words_and_gaps.take(
            np.arange(0, len(self._edges), 2)
        ).dictionary_encode()

    @property
    def codes(self) -> np.ndarray:
        """For each word, its place in the dictionary."""
        return self._encoded.indices.to_numpy()

    @property
    def dictionary(self) -> pa.Array:
        """The distinct words."""
        return self._encoded.dictionary

    def hashes(self) -> np.ndarray:
        """For each word, a 64-bit hash that is the same in every batch."""
        return hash_words(self.dictionary)[self.codes]

    def window_starts(self, width: int) -> np.ndarray:
        """The words at which ``width`` consecutive words of one text begin."""
        return expand_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def text_of(self, words: np.ndarray) -> np.ndarray:
        """The text to which each of ``words`` belongs."""
        return np.searchsorted(self.bounds, words, side="right") - 1

    def byte_range(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Where in their text the words ``first`` begin and the words ``last`` stop."""
        origins = self._text_starts[self.text_of(first)]
        return self._edges[2 * first] - origins, self._edges[2 * last + 1] - origins


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each of some binary values."""
    hashes = map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False))
    return np.fromiter(hashes, np.uint64, len(words))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` values from each place on, built by doubling the covered length."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = hashes[:-step] * _SPREAD + hashes[step:]
        hashes ^= hashes >> np.uint64(32)
        hashes *= _MIX
        covered += step
    return hashes
