"""Column expressions for documents, and helpers to join narrow results back to document rows."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    min_by,
    transform,
    translate,
    xxhash64,
)

from rootzone.llm.staging import stage

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

DOC_KEY_COLUMNS = ["id", "text_hash"]
MISSING_ID = 2**63 - 1


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce(col("text"), lit(""))


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, the format in which tasks receive it."""
    return text_or_empty().cast("binary").alias("text")


def document_key() -> list[Column]:
    """Return a composite key that distinguishes documents even with null or duplicate ids."""
    return [
        coalesce(col("doc_id").cast("long"), lit(MISSING_ID)).alias("id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the :func:`document_key` and :func:`text_bytes` columns."""
    return docs.select(*document_key(), text_bytes())


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_on_document_key(
    docs: DataFrame, keyed_df: DataFrame, name: str, how: str, **extra_keys: Column
) -> DataFrame:
    """Join ``keyed_df`` on :func:`document_key`, packing its columns into the struct ``name``."""
    join_keys = dict(zip(DOC_KEY_COLUMNS, document_key(), strict=True)) | extra_keys
    packed = keyed_df.select(F.struct("*").alias(name))
    return docs.join(
        packed, [expr == col(name)[key] for key, expr in join_keys.items()], how
    )


def without(docs: DataFrame, excluded: DataFrame, **extra_keys: Column) -> DataFrame:
    """Return the rows of ``docs`` whose :func:`document_key` is not in ``excluded`` (anti join)."""
    excluded_keys = excluded.select(*DOC_KEY_COLUMNS, *extra_keys)
    return join_on_document_key(
        docs,
        excluded_keys,
        unique_column_name(docs, "unwanted"),
        "left_anti",
        **extra_keys,
    )


def select_kept_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each document key marked ``kept`` in ``keep_flags``.

    ``keep_flags`` is a materialized result covering every row. Duplicate keys are detected in this
    narrow table, so full rows are compared only for those keys.
    """
    dropped_keys = keep_flags.filter(~col("kept")).select(DOC_KEY_COLUMNS)
    duplicate_keys = (
        keep_flags.filter("kept")
        .groupBy(DOC_KEY_COLUMNS)
        .count()
        .filter(col("count") > 1)
    )
    if (duplicate_keys := stage(duplicate_keys.select(DOC_KEY_COLUMNS))).isEmpty():
        return without(docs, dropped_keys)
    duplicates = join_on_document_key(
        docs, duplicate_keys, unique_column_name(docs, "repeated"), "left_semi"
    )
    deduplicated = (
        duplicates.select(*document_key(), F.struct("*").alias("row"))
        .groupBy(DOC_KEY_COLUMNS)
        .agg(min_by("row", xxhash64(col("row").cast("string"))).alias("row"))
    )
    return without(docs, dropped_keys.union(duplicate_keys)).union(
        deduplicated.select("row.*")
    )


def with_struct_fields(df: DataFrame, struct: Column, *fields: str) -> DataFrame:
    """Compute ``struct`` once for each row, and add its ``fields`` as columns."""
    name = unique_column_name(df, "computed")
    unpacked = {field: col(name)[field] for field in fields}
    return df.withColumn(name, struct).withColumns(unpacked).drop(name)


def lower_ascii(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]
