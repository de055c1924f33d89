"""Find duplicate passages with a sparse suffix array.

Only suffixes that start at a minimizer are kept (about one in sixteen), each truncated to the
context its windows cover. Spark sorts them by the hash of their leading words, and each task
finishes the sort on the words themselves. Adjacent suffixes are compared to the right, and matches
are then extended to the left one word at a time. Every step keeps the array sorted, so a match is
found even if a third suffix initially sorted between the matching pair.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rootzone.llm.buckets import match_chunks, to_document_spans
from rootzone.llm.corpus import MISSING_ID
from rootzone.llm.passages import remove_spans
from rootzone.llm.staging import staged
from rootzone.llm.stretches import NO_WORD, WindowShape
from rootzone.llm.words import TokenizedTexts


def remove_repeats(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id.

    Returns ``docs`` in the format of :func:`~rootzone.llm.passages.remove_spans`. The first
    occurrence of a passage is kept, as are duplicates within one document or id. Null and short
    texts are unchanged. Rows with a null id are deduplicated against all rows that have an id.
    """
    return remove_spans(docs, repeated_spans(docs, min_words))


@staged
def repeated_spans(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Return spans covering exactly the ``min_words``-word windows also found under a smaller id.

    A span is the word range ``[start, stop)`` of the document keyed by ``id`` and ``text_hash``.
    Spans may overlap. ``source_id`` identifies the first document containing part of the span.
    """
    return match_chunks(docs, WindowShape(min_words), _match_suffixes)


def _match_suffixes(stretches: pa.RecordBatch, shape: WindowShape) -> pa.RecordBatch:
    tokens = TokenizedTexts(stretches["text"])
    ids = stretches["id"].to_numpy()
    contexts = shape.align(stretches, tokens, tokens.codes)
    source_ids = np.empty((len(ids), shape.spacing), np.int64)

    order = np.lexsort(contexts[:, shape.spacing - 1 :].T[::-1])
    for column in reversed(range(shape.spacing)):
        order = order[np.argsort(contexts[order, column], kind="stable")]
        windows = contexts[order, column : column + shape.words]
        is_group_start = np.append(True, (windows[1:] != windows[:-1]).any(axis=1))
        min_ids = np.minimum.reduceat(ids[order], np.flatnonzero(is_group_start))
        is_complete = (windows[:, 0] != NO_WORD) & (windows[:, -1] != NO_WORD)
        source_ids[order, column] = np.where(
            is_complete, min_ids[np.cumsum(is_group_start) - 1], MISSING_ID
        )

    rows = np.flatnonzero(source_ids.min(axis=1) < ids)
    is_duplicate = source_ids[rows] < ids[rows, None]
    left_padding = shape.spacing - 1 - stretches["lead"].to_numpy()[rows]
    first = is_duplicate.argmax(axis=1) - left_padding
    last = shape.spacing - 1 - is_duplicate[:, ::-1].argmax(axis=1) - left_padding
    return to_document_spans(
        stretches, rows, first, last + shape.words, source_ids[rows].min(axis=1)
    )
