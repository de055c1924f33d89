"""Parse delivered CSV files using each file's own header.

Deliveries arrive as a ``csv_files`` table, with each file's entire ``content`` in one row, or as a
``csv_lines`` table of files on disk. Suppliers reorder, add and omit columns between files, so
columns are always resolved by name rather than by position.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    bit_xor,
    col,
    concat,
    concat_ws,
    explode,
    get,
    length,
    lit,
    map_from_arrays,
    map_keys,
    posexplode,
    regexp_replace,
    sequence,
    sha2,
    size,
    split,
    substring,
    substring_index,
    transform,
    transform_values,
    when,
    xxhash64,
)

from rootzone.functions.cells import has_unclosed_quote, split_cells
from rootzone.functions.logic import with_pushdown_barrier, first_match
from rootzone.functions.text import parse_number, whole_number_key
from rootzone.functions.times import parse_day, parse_time
from rootzone.sources.csv_records import merge_multiline_records
from rootzone.sources.quarantine import REASON_COLUMN, quarantined
from rootzone.sources.schemas import PROBE_COLUMNS

# Files are repartitioned in blocks of this many lines so that a large file does not cause skew.
BLOCK_LINES = 1_000

EXTRAS = "extras"

_FILE_KEYS = ("file_name", "delivered_at")


@dataclass(frozen=True)
class CsvColumn:
    """An expected CSV column. A line is rejected if a ``required`` cell is empty or unparseable."""

    header: str
    parse: Callable[[Column], Column] | None = None
    required: bool = False
    renamed: str | None = None

    @property
    def name(self) -> str:
        """The column's name in the parsed table."""
        return self.renamed or self.header

    def read(self, cell: Column) -> Column:
        """Parse a cell into a typed value, or null if it is missing, empty or unparseable."""
        if self.parse is None:
            return when(cell != "", cell)
        # Required columns get the barrier because downstream joins and filters use them.
        return (
            with_pushdown_barrier(self.parse(cell))
            if self.required
            else self.parse(cell)
        )


@dataclass(frozen=True)
class CsvLayout:
    """The expected columns of the files delivered to ``folder``.

    With ``quoted_line_breaks``, a quoted cell may span multiple lines, and each multiline record
    is treated as one line. With ``keeps_extras``, unknown columns are preserved instead of ignored.
    """

    folder: str
    columns: tuple[CsvColumn, ...]
    quoted_line_breaks: bool = False
    keeps_extras: bool = False

    def with_measures(self, names: Sequence[str]) -> Self:
        """Return a copy of this layout with additional optional numeric columns."""
        return replace(
            self, columns=(*self.columns, *(CsvColumn(n, parse_number) for n in names))
        )

    def covers(self) -> Column:
        """Return a predicate matching the deliveries that belong to this layout."""
        return col("file_name").startswith(f"{self.folder}/")

    def missing_columns(self) -> Column:
        """Return the expected column names missing from a file's ``header``, in ascending order."""
        expected = lit(sorted(column.header for column in self.columns))
        return array_except(expected, "header")

    def extra_places(self) -> Column:
        """Map each unknown column to its first index in ``header``, naming any unnamed columns."""
        names = transform(
            "header",
            lambda name, index: when(name != "", name).otherwise(
                concat(lit("Unnamed: "), index.cast("string"))
            ),
        )
        extra_names = array_except(
            names, lit([column.header for column in self.columns])
        )
        indices = transform(
            extra_names, lambda name: (array_position(names, name) - 1).cast("int")
        )
        return map_from_arrays(extra_names, indices)


PROBE_FILES = CsvLayout(
    "probes",
    (
        CsvColumn("tree_id", required=True),
        CsvColumn("datetime", parse_time, required=True, renamed="read_at"),
        CsvColumn("treatment", whole_number_key),
    ),
).with_measures(PROBE_COLUMNS)

IRRIGATION_FILES = CsvLayout(
    "irrigation",
    (
        CsvColumn("date", parse_day, required=True),
        CsvColumn("plot_id"),
        CsvColumn("field_id"),
        CsvColumn("treatment"),
        CsvColumn("irr_mm", parse_number),
    ),
)


def parse_and_validate_lines(deliveries: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse and validate each non-empty data line of the layout's files into a typed row.

    Each row has the layout's columns plus ``file_name``, ``delivered_at`` and ``line_no``. Rejected
    rows also have a ``reason`` and the raw ``line``; both are null for valid rows. If enabled by
    the layout, ``n_lines`` holds the record's line count and ``EXTRAS`` maps each unknown column
    to its value.
    """
    line, optional_cols = col("line"), []
    if layout.quoted_line_breaks:
        optional_cols.append(size(split(line, "\n")).cast("long").alias("n_lines"))
    if layout.keeps_extras:
        extra_cells = transform_values(
            "extra_places", lambda _, index: get("cells", index)
        )
        optional_cols.append(extra_cells.alias(EXTRAS))
    tokenized_df = _number_data_lines(
        deliveries.filter(layout.covers()), layout
    ).withColumn("cells", split_cells(line))
    raw_df = tokenized_df.withColumns(
        {
            column.name: get("cells", col("places")[index])
            for index, column in enumerate(layout.columns)
        }
    )
    typed_df = raw_df.withColumns({c.name: c.read(col(c.name)) for c in layout.columns})
    rejection_rules = {
        "unclosed_quote": has_unclosed_quote(line),
        "too_many_cells": size("cells") > col("header_size"),
        **{
            f"bad_{c.header}": col(c.name).isNull()
            for c in layout.columns
            if c.required
        },
    }
    return typed_df.withColumn(
        REASON_COLUMN, with_pushdown_barrier(first_match(rejection_rules))
    ).select(
        "file_name",
        "delivered_at",
        "line_no",
        *optional_cols,
        *(column.name for column in layout.columns),
        REASON_COLUMN,
        when(col(REASON_COLUMN).isNotNull(), line).alias("line"),
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the file, line number, reason and raw text of each line that failed validation."""
    return quarantined(lines).select("file_name", "line_no", REASON_COLUMN, "line")


def describe_files(deliveries: DataFrame) -> DataFrame:
    """Return one row per file, with its ``header`` and a content hash in ``digest``."""
    if "content" in deliveries.columns:
        digest = sha2("content", 256).alias("digest")
        return deliveries.select(
            *_FILE_KEYS, parse_header(col("content")).alias("header"), digest
        )
    hashes = [bit_xor(xxhash64(lit(salt), "line_no", "line")) for salt in range(2)]
    digest = concat_ws(":", F.max("file_size"), *hashes).alias("digest")
    return deliveries.groupBy(*_FILE_KEYS, "header").agg(digest)


def find_extra_headers(deliveries: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return the distinct unexpected column names found in the layout's files."""
    matching_df = deliveries.filter(layout.covers())
    if "content" in matching_df.columns:
        matching_df = matching_df.withColumn("header", parse_header(col("content")))
    headers_df = (
        matching_df.select("header").distinct().filter(col("header") != lit([""]))
    )
    return headers_df.select(explode(map_keys(layout.extra_places()))).distinct()


def parse_header(content: Column) -> Column:
    """Parse the column names from the first line of a file."""
    first_line = regexp_replace(substring_index(content, "\n", 1), r"\A\uFEFF|\r\z", "")
    return split_cells(first_line)


def _number_data_lines(deliveries: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return numbered data lines with their header size and layout column indices (``places``)."""
    indices = [
        (array_position("header", c.header) - 1).cast("int") for c in layout.columns
    ]
    file_cols = [
        *_FILE_KEYS,
        size("header").alias("header_size"),
        array(*indices).alias("places"),
    ]
    if layout.keeps_extras:
        file_cols.append(layout.extra_places().alias("extra_places"))
    if "content" in deliveries.columns and layout.quoted_line_breaks:
        raw_lines_df = _split_into_lines(deliveries, _FILE_KEYS).select(
            *_FILE_KEYS, "line_no", "line"
        )
        deliveries = merge_multiline_records(raw_lines_df)
    if "content" in deliveries.columns:
        lines_df = _split_into_lines(deliveries, file_cols)
    else:
        lines_df = deliveries.select(*file_cols, "line_no", "line")
    is_header = (col("line_no") == 1) & (col("header_size") > 0)
    data_lines_df = lines_df.filter(~is_header & ~col("line").isin("", "\r"))
    return data_lines_df.withColumn("line", _strip_carriage_return(col("line")))


def _split_into_lines(
    files_df: DataFrame, file_cols: Sequence[Column | str]
) -> DataFrame:
    lines = col("lines")
    with_header_df = files_df.withColumns(
        {"header": parse_header(col("content")), "lines": split("content", "\n")}
    )
    block_starts = sequence(lit(1), size(lines), lit(BLOCK_LINES))
    blocks = transform(block_starts, lambda start: F.slice(lines, start, BLOCK_LINES))
    return (
        with_header_df.select(*file_cols, posexplode(blocks).alias("block_no", "block"))
        .repartition("file_name", "block_no")
        .select("*", posexplode("block").alias("offset", "line"))
        .withColumn(
            "line_no", col("block_no").cast("long") * BLOCK_LINES + col("offset") + 1
        )
    )


def _strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), substring(line, 1, length(line) - 1)).otherwise(
        line
    )
