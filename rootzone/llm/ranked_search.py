"""Exact BM25 top-k retrieval for many queries, using integer scores.

A score is the inner product of a query's term weights and a document's saturated term frequencies.
Term frequencies are materialized once, in *segments* that each cover a few megabytes of text. A
search joins them with the query terms, and each task builds a ball tree over the documents of a few
segments and searches it for a block of queries. A small sample of the trees is searched first. Its
results give each query a score threshold, which the remaining trees use to prune from the root.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    asc_nulls_last,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    row_number,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from rootzone.llm.ball_tree import BallTree, SparseVectors
from rootzone.llm.batches import (
    lengths_to_offsets,
    pack_binary,
    rebatch_by_text_size,
    unpack_binary,
)
from rootzone.llm.corpus import text_bytes, text_or_empty
from rootzone.llm.inverted_index import extract_terms
from rootzone.llm.staging import stage, staged
from rootzone.llm.words import ALPHANUMERIC_TABLE, TokenizedTexts
from rootzone.operators.skew import repartition_for_fanout
from rootzone.workspace import compute_aggregates

SEGMENT_BYTES = 2**23
SEGMENTS_PER_TREE = 2
QUERIES_PER_BLOCK = 1024
TERMS_PER_BLOCK = 2**16
TREES_PER_SCOUT = 8

# Sentinel term whose row lists a segment's documents and counts those with at least one term.
ALL_DOCUMENTS_TERM = b""

_COUNTS_SCHEMA = (
    "segment long, term binary, n_documents long, n_uses long, rows binary, counts binary,"
    " documents array<struct<doc_id long, n_terms long>>"
)
_HITS_SCHEMA = "query long, doc_id long, score long"


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: saturation ``k1`` in tenths and length normalization ``b`` in percent."""

    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1_tenths must not be negative, and b_percent lies from 0 to 100"
            )

    def length_factors(
        self, doc_lengths: list[int], n_documents: int, n_uses: int
    ) -> np.ndarray:
        """Return length normalization factors in percent, where an average document gets 100."""
        b = self.b_percent
        return np.array(
            [100 - b + b * n * n_documents // n_uses for n in doc_lengths], np.int64
        )

    def saturated(self, counts: np.ndarray, length_factors: np.ndarray) -> np.ndarray:
        """Return the saturated term frequencies, in millionths of the term's weight."""
        return 10**9 * counts // (1000 * counts + self.k1_tenths * length_factors)


@dataclass(frozen=True)
class TermCounts:
    """Per-document term frequencies. The table can be saved anywhere and wrapped again later."""

    table: DataFrame

    @classmethod
    def build(cls, docs: DataFrame) -> "TermCounts":
        """Compute and materialize the term frequencies of every row. A null text has no terms."""
        texts = docs.select(col("doc_id").cast("long"), text_bytes())
        return cls(stage(texts.mapInArrow(_count_partition, _COUNTS_SCHEMA)))


@staged
def search(
    corpus: DataFrame | TermCounts,
    items: DataFrame,
    k: int = 10,
    formula: Bm25 = Bm25(),
) -> DataFrame:
    """Return the ``item_id``, ``rank``, ``doc_id`` and ``score`` of each item's top ``k`` hits.

    Terms are runs of digits, ASCII letters and non-ASCII characters, with A to Z lowercased. Each
    distinct term in an item's ``text`` counts once. Only positive scores are returned, so a null or
    blank text on either side produces no rows. Ties are broken by id, with nulls last. Duplicate
    documents are counted and ranked separately, and every row of ``items`` gets its own ranking.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    counts = corpus if isinstance(corpus, TermCounts) else TermCounts.build(corpus)
    queries = _prepare_queries(items)
    term_col = explode(array_append("terms", lit(ALL_DOCUMENTS_TERM))).alias("term")
    query_terms = queries.select("block", "query", term_col)
    postings = stage(
        counts.table.join(
            stage(query_terms.select("term").distinct()), "term", "left_semi"
        )
    )

    agg_exprs = {name: zeroifnull(F.sum(name)) for name in ("n_documents", "n_uses")}
    corpus_stats = compute_aggregates(
        postings.filter(col("term") == lit(ALL_DOCUMENTS_TERM)), **agg_exprs
    )
    idf = log(
        lit(2.0 * corpus_stats["n_documents"] + 2) / (2 * F.sum("n_documents") + 1)
    )
    weights = stage(postings.groupBy("term").agg(floor(1000 * idf).alias("weight")))

    def search_tree(group: pa.Table) -> pa.Table:
        return _search_tree(
            group.combine_chunks().to_batches()[0], k, formula, corpus_stats
        )

    def find_hits(postings_df: DataFrame, query_terms_df: DataFrame) -> DataFrame:
        query_list = collect_list(struct("query", "floor")).alias("askers")
        queries_by_term = (
            query_terms_df.groupBy("block", "term")
            .agg(query_list)
            .join(weights, "term")
        )
        partitioned = repartition_for_fanout(
            postings_df.join(stage(queries_by_term), "term"), "tree", "block"
        )
        return partitioned.groupBy("tree", "block").applyInArrow(
            search_tree, _HITS_SCHEMA
        )

    postings = postings.withColumn(
        "tree", col("segment") - col("segment") % SEGMENTS_PER_TREE
    )
    is_sampled = pmod(xxhash64("tree"), lit(TREES_PER_SCOUT)) == 0
    sample_hits = find_hits(
        postings.filter(is_sampled),
        query_terms.withColumn("floor", lit(None).cast("long")),
    )
    sample_hits = stage(_top_k_hits(sample_hits, k))
    thresholds = sample_hits.filter(col("rank") == k).select(
        "query", col("score").alias("floor")
    )
    remaining_hits = find_hits(
        postings.filter(~is_sampled), query_terms.join(thresholds, "query", "left")
    )
    ranked = _top_k_hits(remaining_hits.unionByName(sample_hits.drop("rank")), k)
    return ranked.join(queries, "query").select("item_id", "rank", "doc_id", "score")


def _prepare_queries(items: DataFrame) -> DataFrame:
    """Extract each item's distinct ``terms`` and assign it a ``query`` id and a ``block``."""
    terms = (
        array_distinct(extract_terms(text_or_empty()))
        .cast("array<binary>")
        .alias("terms")
    )
    queries = stage(
        items.select("item_id", monotonically_increasing_id().alias("query"), terms)
    )
    totals = compute_aggregates(
        queries, queries=count("*"), terms=zeroifnull(F.sum(size("terms")))
    )
    n_blocks = 1 + max(
        totals["queries"] // QUERIES_PER_BLOCK, totals["terms"] // TERMS_PER_BLOCK
    )
    return queries.withColumn("block", pmod(xxhash64("query"), lit(n_blocks)))


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` hits per query. Spark also applies the limit before the shuffle."""
    rank_window = Window.partitionBy("query").orderBy(
        desc("score"), asc_nulls_last("doc_id")
    )
    return hits.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )


def _count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first_segment = TaskContext.get().partitionId() << 32
    for segment, batch in enumerate(
        rebatch_by_text_size(batches, SEGMENT_BYTES), first_segment
    ):
        yield _count_segment(segment, batch)


def _count_segment(segment: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    tokens = TokenizedTexts(batch["text"], ALPHANUMERIC_TABLE)
    n_rows = len(batch)
    term_doc_keys = tokens.codes.astype(np.int64) * n_rows + np.repeat(
        np.arange(n_rows), tokens.counts
    )
    unique_keys, counts = np.unique(term_doc_keys, return_counts=True)
    term_ids, rows = np.divmod(unique_keys, n_rows)
    doc_freqs = np.bincount(term_ids)
    offsets = lengths_to_offsets(np.append(0, doc_freqs))
    documents = pa.record_batch({"doc_id": batch["doc_id"], "n_terms": tokens.counts})
    doc_offsets = np.append(0, np.full(len(offsets) - 1, n_rows)).astype(np.int32)
    return pa.record_batch(
        {
            "segment": np.full(len(offsets) - 1, segment),
            "term": pa.concat_arrays(
                [pa.array([ALL_DOCUMENTS_TERM]), tokens.dictionary]
            ),
            "n_documents": np.append(np.count_nonzero(tokens.counts), doc_freqs),
            "n_uses": np.append(len(term_doc_keys), np.bincount(tokens.codes)),
            "rows": pack_binary(rows.astype("<u4"), offsets),
            "counts": pack_binary(counts.astype("<u4"), offsets),
            "documents": pa.ListArray.from_arrays(
                doc_offsets, documents.to_struct_array()
            ),
        }
    )


def _search_tree(
    batch: pa.RecordBatch, k: int, formula: Bm25, corpus_stats: dict[str, int]
) -> pa.Table:
    is_doc_list = pc.equal(batch["term"], ALL_DOCUMENTS_TERM)
    doc_lists = batch.filter(is_doc_list).sort_by("segment")
    postings = batch.filter(pc.invert(is_doc_list))
    if not len(postings):
        return pa.table(
            dict.fromkeys(["query", "doc_id", "score"], np.empty(0, np.int64))
        )
    term_ids = postings["term"].dictionary_encode().indices.to_numpy().astype(np.int64)
    doc_ids, doc_vectors = _document_vectors(
        doc_lists, postings, term_ids, formula, corpus_stats
    )
    query_ids, thresholds, query_vectors = _query_vectors(
        postings.take(np.unique(term_ids, return_index=True)[1])
    )
    query_indices, doc_indices, scores = BallTree(doc_vectors).search(
        query_vectors, thresholds, k
    )
    return pa.table(
        {
            "query": query_ids[query_indices],
            "doc_id": doc_ids.take(doc_indices),
            "score": scores,
        }
    )


def _document_vectors(
    doc_lists: pa.RecordBatch,
    postings: pa.RecordBatch,
    terms: np.ndarray,
    formula: Bm25,
    corpus_stats: dict[str, int],
) -> tuple[pa.Array, SparseVectors]:
    """Return a tree's document ids and sparse vectors, both in ascending id order."""
    documents = doc_lists["documents"].flatten()
    segment_offsets = lengths_to_offsets(
        pc.list_value_length(doc_lists["documents"]).to_numpy()
    )
    segment_indices = np.searchsorted(
        doc_lists["segment"].to_numpy(), postings["segment"].to_numpy()
    )
    (rows, offsets), (counts, _) = unpack_binary(
        postings["rows"], "<u4"
    ), unpack_binary(postings["counts"], "<u4")
    rows = rows + np.repeat(segment_offsets[segment_indices], np.diff(offsets))
    factors = formula.length_factors(
        documents.field("n_terms").to_pylist(), **corpus_stats
    )
    values = formula.saturated(counts.astype(np.int64), factors[rows])
    id_order = pc.sort_indices(documents.field("doc_id")).to_numpy()
    doc_indices = np.argsort(id_order)[rows]
    dimensions = np.repeat(terms, np.diff(offsets))
    return documents.field("doc_id").take(id_order), SparseVectors(
        doc_indices, dimensions, values, len(id_order)
    )


def _query_vectors(
    terms: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, SparseVectors]:
    """Return the ids, score thresholds and vectors of queries with any of a tree's ``terms``."""
    query_entries = terms["askers"].flatten()
    dimensions = pc.list_parent_indices(terms["askers"]).to_numpy()
    query_ids, first_indices, query_indices = np.unique(
        query_entries.field("query").to_numpy(), return_index=True, return_inverse=True
    )
    order = np.argsort(query_indices)
    weights = terms["weight"].to_numpy()[dimensions[order]]
    thresholds = query_entries.field("floor").fill_null(1).to_numpy()[first_indices]
    return (
        query_ids,
        thresholds,
        SparseVectors(query_indices[order], dimensions[order], weights, len(query_ids)),
    )
