"""Validate Parquet file schemas on the executors, on any storage that Spark can read.

With an explicit schema, Spark reads a column missing from a file as null, or as its default if it
has one. Each declared column therefore defaults to a *sentinel* above all real values, and a row
containing one identifies the invalid file. This adds no extra reads to a stream. Searching a whole
table for sentinels reads only footers, because their statistics prune every valid file.
"""

import json
import re
from collections.abc import Iterator, Sequence
from itertools import islice
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    conv,
    count_if,
    exists,
    expr,
    format_string,
    isnotnull,
    least,
    lit,
    raise_error,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type
from pyspark.sql.types import ArrayType, BinaryType, DataType, StructField, StructType

from rootzone import files
from rootzone.functions.logic import any_of, first_match
from rootzone.operators.cleaning import union_feeds
from rootzone.sources.schemas import SCHEMAS, declared_schema, require_columns

# Reading up to this many footers on the driver is faster than starting a Spark job.
FOOTERS_WORTH_A_JOB = 64
SUSPECT_FILE_BATCH_SIZE = 1000
# Files up to this size are read in full to get the footer. Larger files each get their own job.
WHOLE_FILE_BYTES = 2**26

_SENTINELS = {
    "int": "2147481571",
    "bigint": "9223372036854770713L",
    "double": "1.7976931348620713E308D",
    "date": "DATE '9999-12-13'",
    "string": "'\U0010ffffabsent'",
    "timestamp_ntz": "TIMESTAMP_NTZ '9999-12-13 07:13:00'",
}
_MISSING_COLUMN_PATTERN = re.compile(r"Table \w+ lacks the column \w+ in \S+")
_TYPE_MISMATCH_PATTERN = re.compile(
    r"reading file (\S+)\. Data type mismatches.*? column \[(.*?)\]"
)
_UNREADABLE = ""


def schema_with_sentinels(table: str) -> StructType:
    """Return the declared schema of ``table`` with sentinel defaults for its primitive columns."""

    def with_sentinel(field: StructField) -> StructField:
        sentinel = _SENTINELS.get(field.dataType.simpleString())
        return StructField(
            field.name,
            field.dataType,
            metadata=sentinel and {"EXISTS_DEFAULT": sentinel},
        )

    return StructType([*map(with_sentinel, declared_schema(table))])


def fail_on_sentinels(df: DataFrame, table: str) -> DataFrame:
    """Return the same rows, raising at execution time if a row's file is missing a column."""
    missing_column = first_match(_has_sentinel(declared_schema(table)))
    message = format_string(
        f"Table {table} lacks the column %s in %s", missing_column, _file_path_column()
    )
    validated_df = df.where(
        when(missing_column.isNull(), True).otherwise(raise_error(message))
    )
    # Strip the defaults so that they do not propagate to the schemas of stored tables.
    return validated_df.select(
        [coalesce(name).alias(name) for name in validated_df.columns]
    )


def describe_schema_error(error: Exception) -> str | None:
    """Describe the problem and its file if ``error`` is a missing column or a type mismatch."""
    if missing_column := _MISSING_COLUMN_PATTERN.search(str(error)):
        return unquote(missing_column[0])
    mismatch = _TYPE_MISMATCH_PATTERN.search(str(error))
    return (
        mismatch
        and f"The column {mismatch[2]} has the wrong type in {unquote(mismatch[1])}"
    )


def require_stored_columns(spark: SparkSession, path: str, table: str) -> None:
    """Raise an error naming the file if a non-empty file is missing a declared column of ``table``.

    Partition columns count as present. The first few footers are read on the driver.
    """
    uris = sorted(spark.read.load(path, "parquet", SCHEMAS[table]).inputFiles())
    declared_names = declared_schema(table).names

    def validate_file(uri: str, file_schema: StructType) -> None:
        partition_fields = [
            StructField(name, BinaryType()) for name in _partition_columns(uri)
        ]
        require_columns(
            StructType([*file_schema, *partition_fields]), table, unquote(uri)
        )

    for uri in uris[:FOOTERS_WORTH_A_JOB]:
        if (footer := files.parquet_schema(spark, unquote(uri))) is not None:
            validate_file(
                uri,
                from_arrow_schema(
                    pa.schema(f for f in footer if f.name.lower() in declared_names)
                ),
            )
    if len(uris) > FOOTERS_WORTH_A_JOB:
        suspect_files = _find_suspect_files(
            spark, path, table, _partition_columns(uris[0])
        ).toLocalIterator()
        while batch := [
            uri_to_glob(uri)
            for (uri,) in islice(suspect_files, SUSPECT_FILE_BATCH_SIZE)
        ]:
            for uri, file_schema in read_file_schemas(
                footers(spark.read.load(batch, "binaryFile"))
            ):
                if file_schema is not None:
                    validate_file(uri, file_schema)


def uri_to_glob(uri: str) -> str:
    """Convert a percent-encoded ``uri`` to a Spark glob that matches only that file."""
    return files.without_wildcards(unquote(uri))


def footers(files_df: DataFrame) -> DataFrame:
    """Return ``file`` and ``footer`` for each row of a batch or streaming ``binaryFile`` source."""

    @arrow_udf("string")
    def parse_footers(raw_footers: pa.Array) -> pa.Array:
        def to_spark_type(arrow_type: pa.DataType) -> DataType:
            try:
                return from_arrow_type(arrow_type, prefer_timestamp_ntz=True)
            except TypeError:
                return BinaryType()

        def to_schema_json(raw_footer: bytes | None) -> str:
            try:
                arrow_schema = pq.read_schema(pa.BufferReader(raw_footer or b""))
            except (OSError, pa.ArrowException):
                return _UNREADABLE
            return StructType(
                [StructField(f.name, to_spark_type(f.type)) for f in arrow_schema]
            ).json()

        return pa.array(map(to_schema_json, raw_footers.to_pylist()), pa.string())

    # A Parquet file ends with the footer, its 4-byte little-endian length and 4 magic bytes.
    length_hex = concat(
        *(F.hex(substring("content", -offset, 1)) for offset in range(5, 9))
    )
    tail_size = least(conv(length_hex, 16, 10).try_cast("long") + 8, "length").cast(
        "int"
    )
    is_small = col("length") <= WHOLE_FILE_BYTES
    footer = parse_footers(substring("content", -tail_size, tail_size)).alias("footer")
    large_files_df = files_df.where(~is_small).select(_file_path_column())
    return union_feeds(
        files_df.where(is_small).select(_file_path_column(), footer), large_files_df
    )


def read_file_schemas(footers_df: DataFrame) -> Iterator[tuple[str, StructType | None]]:
    """Collect a bounded batch of :func:`footers`; yield each URI and schema (None if unreadable)."""
    for uri, footer in sorted(footers_df.collect()):
        if footer is not None:
            yield uri, (
                None
                if footer == _UNREADABLE
                else StructType.fromJson(json.loads(footer))
            )
            continue
        try:
            yield uri, footers_df.sparkSession.read.parquet(uri_to_glob(uri)).schema
        except (Py4JJavaError, PySparkException):
            yield uri, None


def _find_suspect_files(
    spark: SparkSession, path: str, table: str, by_folder: Sequence[str]
) -> DataFrame:
    """Find files with a sentinel, or with only nulls in a field that sentinels do not cover.

    Nested fields cannot have defaults, and statistics are not used for ``timestamp_ntz`` columns.
    """
    fields = [field for field in declared_schema(table) if field.name not in by_folder]
    sentinel_fields = [
        f
        for f in fields
        if f.dataType.simpleString() in _SENTINELS.keys() - {"timestamp_ntz"}
    ]
    df = spark.read.load(path, "parquet", schema_with_sentinels(table))
    suspect_df = df.where(
        any_of([lit(False), *_has_sentinel(sentinel_fields).values()])
    ).select(_file_path_column())
    if not_null_checks := [
        check
        for field in fields
        if field not in sentinel_fields
        for check in _has_values(field)
    ]:
        has_all_null_field = any_of(
            count_if(check) == 0 for check in not_null_checks
        ).alias("is_blank")
        per_file_df = (
            spark.read.load(path, "parquet", SCHEMAS[table])
            .groupBy(_file_path_column())
            .agg(has_all_null_field)
        )
        suspect_df = suspect_df.union(per_file_df.where("is_blank").select("file"))
    return suspect_df.distinct()


def _has_sentinel(fields: Sequence[StructField]) -> dict[str, Column]:
    sentinels = {
        field.name: _SENTINELS.get(field.dataType.simpleString()) for field in fields
    }
    return {
        name: col(name) == expr(sentinel)
        for name, sentinel in sentinels.items()
        if sentinel
    }


def _has_values(field: StructField) -> list[Column]:
    """Return a not-null predicate for each leaf field."""
    column = col(field.name)
    data_type = field.dataType
    if isinstance(data_type, StructType):
        return [column[name].isNotNull() for name in data_type.names]
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, StructType
    ):
        return [exists(column[name], isnotnull) for name in data_type.elementType.names]
    return [column.isNotNull()]


def _partition_columns(uri: str) -> list[str]:
    return [name.lower() for name in re.findall(r"/(\w+)=", uri)]


def _file_path_column() -> Column:
    return col("_metadata.file_path").alias("file")
