"""Read CSV files on disk into a table of numbered lines; see ``deliveries`` for cell parsing."""

import posixpath
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    first,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    struct,
    substr,
    url_decode,
)

from rootzone import files
from rootzone.errors import SourceError
from rootzone.operators.cleaning import union_feeds
from rootzone.sources.csv_records import merge_multiline_records
from rootzone.sources.deliveries import CsvLayout, parse_header
from rootzone.workspace import literal_table, materialize

_BLOCK_KEYS = ["path", "offset"]


def read_deliveries(
    spark: SparkSession, layout: CsvLayout, paths: Sequence[str]
) -> DataFrame:
    """Read all lines of the files matching ``paths``, searching folders recursively for ``.csv``.

    Large files are read in parallel while preserving their line numbers. Each file is named
    ``<layout folder>/<path>``, relative to the deepest common folder of ``paths``. An empty file
    yields one empty line. If the layout allows quoted line breaks, each row is a complete record.
    """
    folders, file_paths = _expand_paths(spark, layout, paths)
    reader = spark.read.options(lineSep="\n", recursiveFileLookup=True)
    scans = (
        [reader.text([*map(files.without_wildcards, file_paths)])] if file_paths else []
    )
    if folders:
        reader = reader.option("pathGlobFilter", "*.{csv,CSV}")
        scans.append(reader.text([*map(files.without_wildcards, folders)]))

    parents = [*folders, *map(posixpath.dirname, file_paths)]
    root = posixpath.commonpath(
        [files.strip_scheme_and_host(spark, parent) for parent in parents]
    )
    file_name = concat(lit(layout.folder), _relative_path(root, col("path")))

    # Materialize the nondeterministic position IDs before use, so a retry cannot change them.
    indexed_lines = materialize(union_feeds(*map(_with_block_positions, scans)))
    blocks = materialize(
        _compute_block_metadata(indexed_lines).withColumn("file_name", file_name)
    )
    lines = indexed_lines.join(blocks, _BLOCK_KEYS).withColumn(
        "line_no", col("place") + col("shift")
    )
    all_lines = union_feeds(
        lines,
        _empty_file_placeholders(spark, scans, blocks).withColumn(
            "file_name", file_name
        ),
    ).select(
        "file_name",
        col("modified").cast("timestamp_ntz").alias("delivered_at"),
        "file_size",
        "header",
        "line_no",
        "line",
    )
    return (
        merge_multiline_records(all_lines).select(all_lines.columns)
        if layout.quoted_line_breaks
        else all_lines
    )


def _expand_paths(
    spark: SparkSession, layout: CsvLayout, paths: Sequence[str]
) -> tuple[list[str], list[str]]:
    """Expand ``paths`` into (folders, files), dropping any path inside a matched folder."""
    is_folder: dict[str, bool] = {}
    for path in paths:
        if not (matches := files.glob_paths(spark, path)):
            raise SourceError(f"There are no {layout.folder} files at {path}")
        is_folder |= matches
    prefixes = tuple(f"{path}/" for path in is_folder if is_folder[path])
    top_level = [path for path in is_folder if not path.startswith(prefixes)]
    return [p for p in top_level if is_folder[p]], [
        p for p in top_level if not is_folder[p]
    ]


def _with_block_positions(scan: DataFrame) -> DataFrame:
    """Tag each line with its file block (input split) and an ID that is consecutive within it."""
    return scan.select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("offset"),
        col("_metadata.file_modification_time").alias("modified"),
        col("_metadata.file_size"),
        monotonically_increasing_id().alias("place"),
        make_valid_utf8("value").alias("line"),
    )


def _compute_block_metadata(indexed_lines: DataFrame) -> DataFrame:
    """Compute each block's file ``header`` and the ``shift`` from position IDs to line numbers."""
    blocks = indexed_lines.groupBy(*_BLOCK_KEYS).agg(
        count("*").alias("n_lines"), F.min(struct("place", "line")).alias("first")
    )
    file_window = Window.partitionBy("path").orderBy("offset")
    lines_before = F.sum("n_lines").over(file_window) - col("n_lines")
    return blocks.select(
        *_BLOCK_KEYS,
        (lines_before + 1 - col("first.place")).alias("shift"),
        first("first.line").over(file_window).alias("header"),
    ).withColumn("header", parse_header(col("header")))


def _empty_file_placeholders(
    spark: SparkSession, scans: Sequence[DataFrame], blocks: DataFrame
) -> DataFrame:
    """Create one empty line for each file that Spark listed but skipped as empty."""
    input_files = [(uri,) for scan in scans for uri in scan.inputFiles()]
    empty_files = literal_table(spark, input_files, "uri string").join(
        blocks,
        _relative_path("/", col("uri")) == _relative_path("/", col("path")),
        "left_anti",
    )
    rows = [
        (uri, files.get_modification_time(spark, unquote(uri)))
        for (uri,) in empty_files.collect()
    ]
    return literal_table(spark, rows, "path string, modified timestamp").withColumns(
        {"file_size": lit(0), "header": lit([""]), "line_no": lit(1), "line": lit("")}
    )


def _relative_path(root: str, uri: Column) -> Column:
    """URL-decode ``uri`` and return the part of its path after the folder ``root``."""
    encoded_path = regexp_replace(uri, r"\A[^:/]+:(//[^/]*)?", "")
    path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    return substr(path, lit(len(root.rstrip("/")) + 1))
