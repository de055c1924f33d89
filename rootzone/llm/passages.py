"""Removal of word spans from document text."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, collect_set, sort_array, struct, when

from rootzone.llm.batches import (
    lengths_to_offsets,
    pack_binary,
    expand_ranges,
    split_text_ranges,
    unpack_binary,
)
from rootzone.llm.corpus import (
    DOC_KEY_COLUMNS,
    join_on_document_key,
    unique_column_name,
    text_bytes,
)
from rootzone.llm.words import TokenizedTexts


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return ``docs`` with the words covered by ``spans`` removed from ``text``.

    Adds ``n_words`` (counted before removal) and ``n_removed``. Whitespace after a removed span is
    removed with it; all other whitespace is preserved. Null texts stay null. Rows are kept even
    if all their words are removed.
    """
    spans_col = unique_column_name(docs, "listed")
    result_col = unique_column_name(docs, "cut")
    spans_by_doc = spans.groupBy(DOC_KEY_COLUMNS).agg(
        collect_set(struct("start", "stop")).alias("spans")
    )
    remove_spans_udf = arrow_udf(
        _remove_spans_from_batches, "n_words long, n_removed long, text binary"
    )
    return (
        join_on_document_key(docs, spans_by_doc, spans_col, "left")
        .withColumn(
            result_col,
            remove_spans_udf(text_bytes(), sort_array(col(spans_col)["spans"])),
        )
        .withColumns(
            {
                "text": when(
                    col("text").isNotNull(), col(result_col)["text"].cast("string")
                ),
                "n_words": col(result_col)["n_words"],
                "n_removed": col(result_col)["n_removed"],
            }
        )
        .drop(spans_col, result_col)
    )


def _remove_spans_from_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for texts, spans in batches:
        for row_range in split_text_ranges(texts):
            yield _remove_spans_from_texts(texts[row_range], spans[row_range])


def _remove_spans_from_texts(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    words = TokenizedTexts(texts)
    starts, stops = _merge_overlapping_spans(words, spans)
    rows = words.text_of(starts)
    data, offsets = unpack_binary(texts, "u1")

    byte_starts, _ = words.byte_range(starts, starts)
    byte_stops = np.diff(offsets)[rows]
    has_next_word = stops < words.bounds[rows + 1]
    byte_stops[has_next_word], _ = words.byte_range(
        stops[has_next_word], stops[has_next_word]
    )

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values, len(texts)).astype(np.int64)

    remaining_bytes = np.delete(
        data, expand_ranges(offsets[rows] + byte_starts, byte_stops - byte_starts)
    )
    cleaned_texts = pack_binary(
        remaining_bytes,
        offsets - lengths_to_offsets(sum_per_text(byte_stops - byte_starts)),
    )
    return pa.StructArray.from_arrays(
        [words.counts, sum_per_text(stops - starts), cleaned_texts],
        ["n_words", "n_removed", "text"],
    )


def _merge_overlapping_spans(
    words: TokenizedTexts, spans: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge each text's sorted spans into non-overlapping index ranges of ``words``."""
    word_offsets = np.repeat(
        words.bounds[:-1], pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    starts, stops = (
        word_offsets + endpoints.to_numpy() for endpoints in spans.flatten().flatten()
    )
    running_max_stop = np.maximum.accumulate(stops)
    is_range_start = starts >= np.append(0, running_max_stop)[:-1]
    return starts[is_range_start], running_max_stop[np.roll(is_range_start, -1)]
