"""Counts that describe a text, computed within its row by built-in functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from rootzone.llm.copies import compute_lsh_bands
from rootzone.llm.corpus import WORD_PATTERN, let

SYMBOL_PATTERN = r"[#*$%&|<>]"
NON_LETTER_PATTERN = r"[^a-z\x20\x09-\x0D\p{L}\p{M}]"
REPEAT_WINDOW = 8


def text_statistics(text: Column) -> Column:
    """A struct of counts for a text that is not null. Words are runs of anything but white space.

    ``n_words``, ``n_distinct_words``
        Words, compared as written.
    ``word_chars``, ``n_symbols``, ``n_non_letters``
        Code points in words: all of them, those of ``SYMBOL``, and those that are no letter.
    ``n_lines``, ``n_dup_lines``
        Lines that have a word, and those of them that equal an earlier line.
    ``n_repeat_words``
        Words inside any run of ``REPEAT_WINDOW`` words that the text has more than once.
    ``bands``
        Digests of the least hashes of all such runs. An edited copy nearly always shares one.
    """

    def counts(words: Column, lines: Column, hashes: Column) -> Column:
        named = {
            "n_words": size(words),
            "n_distinct_words": size(array_distinct(words)),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_non_letters": regexp_count(text, lit(NON_LETTER_PATTERN)),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words, hashes),
        }
        longs = (count.cast("long").alias(name) for name, count in named.items())
        return struct(*longs, compute_lsh_bands(hashes).alias("bands"))

    def described(words: Column, lines: Column) -> Column:
        return let(_window_hashes(words), lambda hashes: counts(words, lines, hashes))

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    worded_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        all_words,
        lambda words: let(worded_lines, lambda lines: described(words, lines)),
    )


def _window_hashes(words: Column) -> Column:
    """A hash of each window. A text that is too short for one counts as one."""

    def window_hash(start: Column) -> Column:
        return xxhash64(*(get(words, start + place) for place in range(REPEAT_WINDOW)))

    last_start = greatest(size(words) - REPEAT_WINDOW, lit(0))
    return transform(sequence(lit(0), last_start), window_hash)


def _count_repeated_words(words: Column, hashes: Column) -> Column:
    """Most texts have no two windows with the same hash, and are spared the sort."""
    n_windows = size(words) - REPEAT_WINDOW + 1
    starts = sequence(lit(1), n_windows)

    def window(start: Column) -> Column:
        return concat_ws(" ", F.slice(words, start, REPEAT_WINDOW))

    windows = transform(
        starts, lambda s: struct(window(s).alias("words"), s.alias("start"))
    )
    return (
        when(n_windows < 2, 0)
        .when(size(array_distinct(hashes)) == n_windows, 0)
        .otherwise(
            let(let(sort_array(windows), _repeated_starts), _count_covered_words)
        )
    )


def _repeated_starts(windows: Column) -> Column:
    """The starts, in order, of the sorted ``windows`` that equal a neighbour."""

    def repeated(window: Column, place: Column) -> Column:
        before, after = (get(windows, place + step)["words"] for step in (-1, 1))
        return (window["words"] == before) | (window["words"] == after)

    return sort_array(F.filter(windows, repeated)["start"])


def _count_covered_words(starts: Column) -> Column:
    """How many words the windows at the sorted ``starts`` cover."""
    gaps = transform(starts, lambda start, place: start - get(starts, place - 1))
    return aggregate(gaps, lit(0), lambda n, gap: n + least(gap, lit(REPEAT_WINDOW)))
