"""Detection and removal of training documents contaminated with benchmark text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from rootzone.llm.corpus import DOC_KEY_COLUMNS, let, text_or_empty, without
from rootzone.llm.inverted_index import InvertedIndex, extract_terms
from rootzone.llm.staging import staged
from rootzone.operators.cleaning import union_feeds

_DOCUMENT_KEYS = ["segment", "document"]


def build_benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each item's n-grams of ``window`` terms, labelled with the n-gram text.

    An item shorter than ``window`` yields a single n-gram.
    """
    if window < 1:
        raise ValueError(f"A window needs at least one word, not {window}")

    def build_ngrams(terms: Column) -> Column:
        starts = sequence(lit(1), greatest(size(terms) - window + 1, lit(1)))
        return transform(starts, lambda start: F.slice(terms, start, window))

    ngram = explode(let(extract_terms(text_or_empty()), build_ngrams))
    ngrams = benchmark.select(col("item_id").cast("string"), ngram.alias("terms"))
    return ngrams.withColumn("label", array_join("terms", " "))


@staged
def find_contamination(
    corpus: DataFrame | InvertedIndex,
    benchmark: DataFrame,
    window: int = 10,
    slop: int = 2,
) -> DataFrame:
    """Compute each document's overlap with ``benchmark``, given a corpus or its stored index.

    Returns ``doc_id``, ``n_words``, the word ``spans`` that match a benchmark n-gram, the number
    of words they cover (``n_hit``), the ``item_ids`` of those n-grams as sorted strings, and a
    ``contaminated`` flag. ``n_near`` counts additional spans that match an n-gram with up to
    ``slop`` inserted words; these are reported for review and do not count as contamination.

    Null and blank texts on either side match nothing. Duplicate documents get the same result,
    and duplicate items count once. An item with a null id contaminates, but is not listed.
    """
    index = corpus if isinstance(corpus, InvertedIndex) else InvertedIndex.build(corpus)
    is_exact = col("exact")
    span = struct("start", "stop")
    # Items often share an instruction, so each distinct n-gram is searched for only once.
    ngrams = build_benchmark_ngrams(benchmark, window)
    matches = index.search(ngrams, slop)
    exact_matches = matches.filter(is_exact).select(*_DOCUMENT_KEYS, "label").distinct()
    matched_items = exact_matches.join(
        ngrams.select("label", "item_id").distinct(), "label"
    )
    matches_by_document = (
        union_feeds(matches, matched_items)
        .groupBy(_DOCUMENT_KEYS)
        .agg(
            sort_array(collect_set(when(is_exact, span))).alias("spans"),
            sort_array(collect_set("item_id")).alias("item_ids"),
            size(collect_set(when(~is_exact, span))).cast("long").alias("n_near"),
        )
    )
    return (
        index.documents()
        .join(matches_by_document, _DOCUMENT_KEYS, "left")
        .select(
            "doc_id",
            *DOC_KEY_COLUMNS,
            "n_words",
            coalesce("spans", array()).alias("spans"),
            zeroifnull(_count_covered_words(col("spans"))).alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
            zeroifnull("n_near").alias("n_near"),
        )
        .withColumn("contaminated", col("n_hit") > 0)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by :func:`find_contamination`. Other rows are unchanged."""
    return without(
        docs, find_contamination(docs, benchmark, window, slop=0).filter("contaminated")
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by at least one of the sorted ``spans``."""

    def build_state(n_words: Column, max_stop: Column) -> Column:
        return struct(
            n_words.cast("long").alias("words"), max_stop.cast("long").alias("reach")
        )

    def merge_span(acc: Column, span: Column) -> Column:
        max_stop = greatest(acc["reach"], span["stop"])
        return build_state(
            acc["words"] + max_stop - greatest(acc["reach"], span["start"]), max_stop
        )

    return aggregate(spans, build_state(lit(0), lit(0)), merge_span)["words"]
