"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize documents.

Each stage consumes the full output of the previous one. Every stage except the last preserves its
input columns, including any extra ones. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, struct, when

from rootzone.llm import bpe, suffix_array
from rootzone.llm.corpus import WORD_PATTERN, unique_column_name, text_bytes
from rootzone.llm.decontamination import drop_contaminated
from rootzone.llm.near_duplicates import drop_near_duplicates
from rootzone.llm.quality import drop_low_quality
from rootzone.llm.queries import read_table
from rootzone.llm.staging import staged
from rootzone.session import get_spark


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers within each language and source."""
    return drop_low_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50+ words that also occur in a lower-id document, and update ``n_chars``.

    Documents that lose all their words are dropped. Those that lose none, including documents with
    null text, are unchanged.
    """
    row_col = unique_column_name(docs, "row")
    deduped_df = suffix_array.remove_repeats(
        docs.select("doc_id", "text", struct("*").alias(row_col))
    )
    is_unchanged = col("n_removed") == 0
    updated_row = col(row_col).withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(is_unchanged, col(row_col)["n_chars"]).otherwise(length)
        updated_row = updated_row.withField("n_chars", n_chars)
    filtered_df = deduped_df.filter(is_unchanged | col("text").rlike(WORD_PATTERN))
    return filtered_df.select(updated_row.alias(row_col)).select(f"{row_col}.*")


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a 10-word span of a benchmark item, or a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and a ``lossless`` round-trip flag. Nulls yield no tokens."""
    row_col = unique_column_name(docs, "row")
    vocabulary = bpe.load_vocabulary(spark)
    tokenized_df = bpe.round_trip(
        docs.select("text", struct("*").alias(row_col)), vocabulary
    )
    encoded_row = (
        col(row_col)
        .withField("token_ids", col("token_ids"))
        .withField("n_tokens", size("token_ids").cast("long"))
        .withField("lossless", col("decoded") == text_bytes())
    )
    return tokenized_df.select(encoded_row.alias(row_col)).select(f"{row_col}.*")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_quotes),
    ("byte_level_bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is staged as Parquet in the shared folder and cleaned up once the next
    stage completes.
    """

    @staged
    def run_stages(n_stages: int) -> DataFrame:
        docs = (
            run_stages(n_stages - 1)
            if n_stages > 1
            else read_table(spark, sf_dir, "documents")
        )
        _, apply_stage = STAGES[n_stages - 1]
        return apply_stage(spark, docs, sf_dir)

    return run_stages(len(STAGES))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder that receives the encoded documents")
    args = parser.parse_args()
    run(get_spark("corpus-pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
