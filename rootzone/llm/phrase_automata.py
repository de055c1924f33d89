"""Repeated passage detection using sharded Aho-Corasick automata.

Every document is scanned, and each chunk that could contain a repeated passage is routed to the
one shard responsible for that passage. The cost therefore scales with corpus size, rather than
corpus size times shard count. Each shard counts its windows to confirm which are repeated, merges
those into passages, compiles the passages into a word-level automaton, and runs it over the
shard's text. Only exact word-for-word matches found by the automaton are removed.
"""

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rootzone.llm.batches import find_run_starts
from rootzone.llm.buckets import match_chunks, to_document_spans
from rootzone.llm.passages import remove_spans
from rootzone.llm.staging import staged
from rootzone.llm.stretches import WindowShape
from rootzone.llm.words import TokenizedTexts, window_hashes

NO_PHRASE = -1


def remove_repeats(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also occurs under a smaller document id.

    The output format is that of :func:`~rootzone.llm.passages.remove_spans`. Sequences are matched
    against the original input, not the text left after removal. Repeats within one document or id
    are kept, and null and short texts are unchanged. Null ids sort last, so a row with a null id
    loses any passage that also occurs in a row with a non-null id.
    """
    return remove_spans(docs, later_occurrences(docs, min_words))


@staged
def later_occurrences(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Return all occurrences of each repeated passage outside its first document, ``source_id``.

    An occurrence is the word range ``[start, stop)`` in the document identified by ``id`` and
    ``text_hash``. A long repeat is reported as several overlapping passages.
    """
    return match_chunks(docs, WindowShape(min_words), _scan_shard)


def _scan_shard(stretches: pa.RecordBatch, shape: WindowShape) -> pa.RecordBatch:
    words = TokenizedTexts(stretches["text"])
    ids = stretches["id"].to_numpy()
    starts, stops = _find_repeated_passages(words, ids, shape.words)

    # Encode each word as one character. A shard has fewer words than Unicode has code points.
    symbols = (
        (words.codes + 1).astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
    )
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for passage_id, (start, stop) in enumerate(
        zip(starts.tolist(), stops.tolist(), strict=True)
    ):
        automaton.add_word(symbols[start:stop], passage_id)
    automaton.make_automaton()
    matches = list(automaton.iter(symbols)) if len(automaton) else []

    match_ends, passage_ids = np.array(matches, np.int64).reshape(-1, 2).T
    rows = words.text_of(match_ends)
    stop = match_ends + 1 - words.bounds[rows]
    start = stop - (stops - starts)[passage_ids]
    source_ids = ids[words.text_of(starts)][passage_ids]
    is_repeat = (start >= 0) & (source_ids < ids[rows])
    return to_document_spans(
        stretches,
        rows[is_repeat],
        start[is_repeat],
        stop[is_repeat],
        source_ids[is_repeat],
    )


def _find_repeated_passages(
    words: TokenizedTexts, ids: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop of the first occurrence of each passage shared by multiple ids.

    Windows with the same fingerprint form a phrase. Two phrases are merged into one passage if
    they always occur together, so matching the passage finds all occurrences of both.
    """
    window_starts = words.window_starts(window_size)
    rows = words.text_of(window_starts)
    fingerprints = window_hashes(words.hashes(), window_size)[window_starts]
    order = np.lexsort((ids[rows], fingerprints))
    run_starts = find_run_starts(fingerprints[order])
    counts = np.diff(run_starts, append=len(order))
    first_occurrences = order[run_starts]
    is_repeated = ids[rows[first_occurrences]] < np.maximum.reduceat(
        ids[rows[order]], run_starts
    )

    phrase_ids = np.empty(len(order), np.int64)
    phrase_ids[order] = np.repeat(np.arange(len(run_starts)), counts)
    successors = np.where(
        np.diff(rows, append=-1) == 0, np.roll(phrase_ids, -1), NO_PHRASE
    )
    first_successor = successors[first_occurrences]
    has_same_successor = np.logical_and.reduceat(
        (successors == first_successor[phrase_ids])[order], run_starts
    )
    merges_with_next = (
        has_same_successor
        & (first_successor != NO_PHRASE)
        & (counts[first_successor] == counts)
    )

    merges_with_prev = np.zeros(len(run_starts), bool)
    merges_with_prev[first_successor[merges_with_next]] = True
    first_windows, last_windows = (
        np.sort(window_starts[first_occurrences[is_repeated & ~is_merged]])
        for is_merged in (merges_with_prev, merges_with_next)
    )
    return first_windows, last_windows + window_size
