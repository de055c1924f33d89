"""Queries that apply each corpus operator to a full table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
)

from rootzone.llm import bpe, chat, phrase_automata, ranked_search, suffix_array
from rootzone.llm.corpus import WHITESPACE_PATTERN, text_bytes, text_or_empty
from rootzone.llm.decontamination import find_contamination
from rootzone.llm.exact_duplicates import find_exact_duplicates
from rootzone.llm.manifest import Manifest
from rootzone.llm.near_duplicates import find_near_duplicates
from rootzone.llm.quality import evaluate_quality
from rootzone.llm.scoring import score_documents, train_model
from rootzone.llm.sharding import document_size, shard_documents
from rootzone.llm.url_filter import ALLOW, BLOCK, classify_urls, create_rule_table

N_SHARDS = 16

# URL filter rules for crawled pages, as (verdict, host, path).
URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, across 16 shards of nearly equal byte size."""
    columns = [
        "doc_id",
        document_size().alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
    ]
    sharded = shard_documents(
        read_table(spark, data_dir, "documents"), N_SHARDS, columns
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "divided",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.round_trip(docs, bpe.load_vocabulary(spark), packed=True).select(
        "doc_id",
        (length("token_ids") / 4).cast("long").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_filter_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow or block verdict and the matching rule for each crawled page."""
    classified = classify_urls(
        read_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the full corpus."""
    docs = read_table(spark, data_dir, "documents")
    return score_documents(docs, train_model(docs))


def phrase_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document repeats from earlier ones, and hash the remaining words."""
    cleaned = phrase_automata.remove_repeats(read_table(spark, data_dir, "documents"))
    normalized_text = trim(regexp_replace(text_or_empty(), WHITESPACE_PATTERN, " "))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing long passages found in an earlier document."""
    cleaned = suffix_array.remove_repeats(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", "text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word overlap with the benchmark, and a digest of the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "n_near",
    )


def quality_filter_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and the results of the base rules and outlier check."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = evaluate_quality(read_table(spark, data_dir, "documents"))
    result_cols = ["base_failed", "kept", "distance", "judged_by", "converged"]
    return evaluated.select("doc_id", *count_cols, *result_cols)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component and whether the document is kept."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical apart from whitespace, and identify the one to keep."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten matching documents for each benchmark item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return ranked_search.search(docs, benchmark)


def manifest_digests(docs: DataFrame, edits: DataFrame) -> DataFrame:
    """Return each document's manifest hashes and whether its proof verifies after ``edits``."""
    manifest = Manifest.build(docs)
    root = lit(manifest.root()).cast("string")
    siblings = transform("proof", lambda step: concat(step["left"], step["right"]))
    return manifest.versions(edits).select(
        "doc_id",
        "leaf",
        "subroot",
        root.alias("root"),
        sha2(array_join(siblings, ""), 256).alias("proof_sha256"),
        col("version_root").alias("folded_root"),
        (col("version_root") == root).alias("verified"),
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then parse the output to compute counts and digests for each."""
    formatted = col("formatted")
    lines = transform("turns", lambda t: concat_ws("\n", t["role"], t["text"], lit("")))
    count_cols = ["n_turns", "formatted_chars", "n_escaped"]
    text_arrays = {
        "lines": lines,
        "loss": chat.extract_masked_texts(formatted, col("loss_mask")),
    }
    parts = (
        chat.format_conversations(turns)
        .withColumn("turns", chat.parse_turns(formatted))
        .withColumns(
            {name: array_join(segments, "") for name, segments in text_arrays.items()}
        )
        .withColumns({"n_turns": size("turns"), "formatted_chars": length(formatted)})
    )
    # Per-part digests cannot be combined, so reassemble split conversations before hashing.
    reassembled = (
        parts.filter("NOT is_whole")
        .groupBy("conv_id")
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            *map(_concat_parts, text_arrays),
        )
    )
    return reassembled.union(
        parts.filter("is_whole").select(reassembled.columns)
    ).select(
        "conv_id",
        "n_turns",
        sha2("lines", 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_escaped",
    )


def _concat_parts(text: str) -> Column:
    return array_join(sort_array(collect_list(struct("part", text)))[text], "").alias(
        text
    )
