"""Score documents by masked pseudo-likelihood (Salazar et al., 2020).

A document's score is the sum, over all its words, of the log-probability of the word given its
left and right context. That probability is the product of two factors:

* the window network predicts the word's *code*, whose first digit is a hash of the word's suffix
  and whose other digits are a hash of the whole word. Every word has a code, however rare or long
  it is, so the network's size and cost per word are independent of the corpus;
* the word's corpus count determines its probability given that code. The counts cover the entire
  vocabulary, so they are kept in a DataFrame and joined.

Text is tokenized on whitespace, and only the letters A to Z are lowercased.
"""

from collections.abc import Iterator
from contextvars import copy_context
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exp,
    explode,
    floor,
    isnotnull,
    isnull,
    length,
    log1p,
    log2,
    monotonically_increasing_id,
    try_divide,
    xxhash64,
    zeroifnull,
)

from rootzone.llm.batches import (
    lengths_to_offsets,
    pack_binary,
    rebatch_by_text_size,
    unpack_binary,
)
from rootzone.llm.corpus import text_bytes
from rootzone.llm.staging import stage, staged
from rootzone.llm.training import TrainingConfig, fit_network, build_sequences
from rootzone.llm.window_network import (
    NUM_CODES,
    CODES_PER_ENDING,
    DIGIT_RADICES,
    Digit,
    Weights,
    build_code_tree,
    initial_weights,
    log_probabilities,
)
from rootzone.llm.words import LOWERCASE_TABLE, TokenizedTexts, hash_words
from rootzone.workspace import compute_aggregates, literal_table, staging_scope

BATCH_BYTES = 2**23
SEQUENCE_BATCH_SIZE = 128

# Number of short, frequent words whose counts are shipped with each task. This reduces join volume
# without affecting scores.
CARRIED_WORDS = 2**18
MAX_INLINE_WORD_LENGTH = 32

_ENCODED_CORPUS_SCHEMA = "word binary, code long, count long, key long, codes binary"
_NETWORK_SCHEMA = "part int, shape array<int>, values binary"


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the word ``counts`` of its training corpus.

    ``totals`` holds the sum of word counts for each code, with add-one smoothing: one is added for
    each known word, and one more for all unseen words combined.
    """

    counts: DataFrame
    totals: np.ndarray
    tree: list[Digit]
    weights: Weights

    @classmethod
    def of(cls, counts: DataFrame, weights: Weights) -> "LanguageModel":
        """Build a model from word counts and weights. Collects one row per code to the driver."""
        code_stats = counts.groupBy("code").agg(F.sum("count"), count("*")).toArrow()
        codes, *aggregates = (column.to_numpy() for column in code_stats.columns)
        occurrences, vocab_sizes = (
            np.bincount(codes, values, NUM_CODES) for values in aggregates
        )
        tree = build_code_tree(occurrences, len(weights.hidden_bias))
        return cls(counts, occurrences + vocab_sizes + 1, tree, weights)

    def save(self, path: str) -> None:
        """Write the model to a new directory as two Parquet tables, for scoring other corpora."""
        weight_rows = [
            (i, w.shape, w.astype("<f4").tobytes()) for i, w in enumerate(self.weights)
        ]
        self.counts.write.parquet(f"{path}/counts")
        network_df = literal_table(
            self.counts.sparkSession, weight_rows, _NETWORK_SCHEMA
        )
        network_df.coalesce(1).write.parquet(f"{path}/network")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a saved model. The network is written last, so a partial save cannot be loaded."""
        rows = sorted(
            spark.read.schema(_NETWORK_SCHEMA).parquet(f"{path}/network").collect()
        )
        arrays = (
            np.frombuffer(values, "<f4").reshape(shape) for _, shape, values in rows
        )
        return cls.of(spark.read.parquet(f"{path}/counts"), Weights(*arrays))


def train_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Count words and train on all of ``docs``, independently of row order and partitioning.

    Duplicate rows (same id and text) all contribute to the counts, but are deduplicated for network
    training. A corpus with no words yields a uniform distribution over codes.
    """
    sizes = (config.radius, config.embedding_size, config.hidden_size)
    keyed_df = docs.select(xxhash64("doc_id", "text").alias("key"), text_bytes())
    grouped = keyed_df.mapInArrow(_encode_corpus, _ENCODED_CORPUS_SCHEMA).groupBy(
        "word", "code", "key", "codes"
    )
    outer_ctx = copy_context()
    with staging_scope():
        agg_df = stage(grouped.agg(F.sum("count").alias("count")))
        counts = outer_ctx.run(
            stage, agg_df.filter(isnull("key")).select("word", "code", "count")
        )
        model = LanguageModel.of(counts, initial_weights(*sizes, config.seed))
        n_words = compute_aggregates(counts, words=F.sum("count"))["words"] or 0
        encoded_df = agg_df.filter(isnotnull("key")).select("key", "codes")
        weights = fit_network(encoded_df, n_words, model.weights, model.tree, config)
    return replace(model, weights=weights)


@staged
def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, summed ``log_prob`` and ``pseudo_perplexity``.

    Lower perplexity means the text is more similar to the training corpus. A null or blank text has
    no tokens, a ``log_prob`` of 0 and a null perplexity. An out-of-vocabulary word is scored as one
    additional word under its code. Ids may be null or duplicated.
    """
    network = replace(model, counts=None)
    frequent_counts = _frequent_words(model.counts)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, BATCH_BYTES):
            yield from _score_batch(batch, network, frequent_counts).to_batches()

    indexed_df = docs.select(
        monotonically_increasing_id().alias("row"),
        col("doc_id").cast("long"),
        text_bytes(),
    )
    schema = "row long, doc_id long, n_tokens long, log_prob double, word binary, rows array<long>"
    partial_scores_df = stage(indexed_df.mapInArrow(score_partition, schema))
    log_counts_df = (
        partial_scores_df.select("word", "rows")
        .join(model.counts.hint("shuffle_hash"), "word")
        .select(explode("rows").alias("row"), log1p("count").alias("log_count"))
        .groupBy("row")
        .agg(F.sum("log_count").alias("log_counts"))
    )
    log_prob = col("log_prob") + zeroifnull("log_counts")
    return (
        partial_scores_df.filter(col("row").isNotNull())
        .join(log_counts_df, "row", "left")
        .select(
            "doc_id",
            "n_tokens",
            log_prob.alias("log_prob"),
            exp(-try_divide(log_prob, "n_tokens")).alias("pseudo_perplexity"),
        )
    )


def word_codes(words: pa.Array) -> np.ndarray:
    """Compute each word's code from hashes of its suffix (last two bytes) and the whole word."""
    data, offsets = unpack_binary(words, "u1")
    last_byte = data[offsets[1:] - 1]
    prev_byte = data[np.maximum(offsets[1:] - 2, offsets[:-1])]
    suffix_hashes = (
        (prev_byte.astype(np.int64) * 256 + last_byte) % 509 % DIGIT_RADICES[0]
    )
    return suffix_hashes * CODES_PER_ENDING + (
        hash_words(words) % CODES_PER_ENDING
    ).astype(np.int64)


def _encode_corpus(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each batch, emit one count row per distinct word and one encoded row per document."""
    for batch in rebatch_by_text_size(batches, BATCH_BYTES):
        words = TokenizedTexts(batch["text"], LOWERCASE_TABLE)
        codes = word_codes(words.dictionary)
        word_counts = {
            "word": words.dictionary,
            "code": codes,
            "count": np.bincount(words.codes),
        }
        encoded_docs = {
            "key": batch["key"],
            "codes": pack_binary(codes.astype("<u2")[words.codes], words.bounds),
        }
        yield from _union_tables(word_counts, encoded_docs).to_batches()


def _union_tables(*column_dicts: dict) -> pa.Table:
    return pa.concat_tables(map(pa.table, column_dicts), promote_options="default")


def _frequent_words(counts: DataFrame) -> pa.Table:
    """Collect the most frequent short words and their counts.

    A histogram filters out most words first, so that not every task returns its own full top-k.
    """
    candidates_df = counts.filter(length("word") <= MAX_INLINE_WORD_LENGTH).select(
        "word", "count"
    )
    count_bucket = floor(log2("count"))
    n_words = 0
    for bucket, size in sorted(
        candidates_df.groupBy(count_bucket).count().collect(), reverse=True
    ):
        if (n_words := n_words + size) >= CARRIED_WORDS:
            candidates_df = candidates_df.filter(count_bucket >= bucket)
            break
    return (
        stage(candidates_df.orderBy(desc("count")).limit(CARRIED_WORDS))
        .toArrow()
        .combine_chunks()
    )


def _score_batch(
    batch: pa.RecordBatch, model: LanguageModel, carried: pa.Table
) -> pa.Table:
    """Return one partial score row per document and one lookup row per distinct rare word.

    Rare words are those missing from ``carried``, the frequent-word counts. Their counts are added
    to the scores by a later join.
    """
    words = TokenizedTexts(batch["text"], LOWERCASE_TABLE)
    codes = word_codes(words.dictionary)
    counts = carried["count"].take(
        pc.index_in(words.dictionary, carried["word"].combine_chunks())
    )
    counts = counts.fill_null(0).to_numpy()
    sequences, positions = build_sequences(
        codes[words.codes], words.counts, model.weights.radius
    )
    log_probs = [
        log_probabilities(
            model.weights, model.tree, sequences[start : start + SEQUENCE_BATCH_SIZE]
        )
        for start in range(0, len(sequences), SEQUENCE_BATCH_SIZE)
    ]
    scores = (
        np.concatenate(log_probs)[positions]
        + np.log((counts + 1) / model.totals[codes])[words.codes]
    )

    doc_indices = np.repeat(np.arange(len(batch)), words.counts)
    partial_scores = {
        "row": batch["row"],
        "doc_id": batch["doc_id"],
        "n_tokens": words.counts,
        "log_prob": np.bincount(doc_indices, scores, len(batch)).astype(np.float64),
    }
    is_rare_word = counts == 0
    is_rare_token = is_rare_word[words.codes]
    rare_ids = words.codes[is_rare_token].astype(np.int64)
    rare_doc_indices = np.sort(
        rare_ids * len(batch) + doc_indices[is_rare_token]
    ) % len(batch)
    offsets = lengths_to_offsets(
        np.bincount(rare_ids, minlength=len(is_rare_word))[is_rare_word]
    )
    inverted_index = {
        "word": words.dictionary.filter(is_rare_word),
        "rows": pa.ListArray.from_arrays(
            offsets.astype(np.int32), batch["row"].take(rare_doc_indices)
        ),
    }
    return _union_tables(partial_scores, inverted_index)
