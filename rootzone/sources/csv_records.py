"""Merge CSV lines into multiline records where quoted cells contain line breaks.

Whether a line break is inside quotes depends on everything before it in the file, but no task should
have to read a whole file. Each line's ending quote state is therefore computed for both starting
states: outside and inside quotes. These state transitions compose, so a prefix scan runs within
blocks of lines and then across each file's blocks to find every block's actual starting state.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    every,
    floor,
    greatest,
    lag,
    last,
    lit,
    max_by,
    min_by,
    regexp_replace,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from rootzone.functions.cells import has_unclosed_quote, split_cells
from rootzone.operators.skew import join_group_totals
from rootzone.workspace import materialize

BLOCK_LINES = 10_000
# A quote that stays open for more lines than this is treated as unterminated.
MOST_RECORD_LINES = 1_000_000

_BLOCK_KEYS = ["file_name", "block"]
_QUOTE_STATE_COLUMNS = ("from_outside", "from_inside")


def merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge rows of ``file_name``, ``line_no`` and ``line`` into one row per CSV record.

    Each record keeps the line number and other columns of its first line. ``line`` holds its full
    text, and ``header`` holds the cells of the file's first record. An unterminated quote turns the
    rest of the file into one record, truncated to its first line. If that record is the header,
    ``header`` is empty.
    """
    extra_columns = lines.drop("file_name", "header", "line_no", "line").columns
    scanned_lines = materialize(_scan_lines(lines.drop("header")))
    blocks = materialize(_scan_blocks(scanned_lines))

    line_no = col("line_no")
    first_line = col("first_line")
    previous_end = greatest(_select_by_quote_state("ended_{}"), "ended_before", lit(0))
    record_lines = scanned_lines.join(blocks, _BLOCK_KEYS).withColumn(
        "first_line", previous_end + 1
    )
    is_single_line = (line_no == first_line) & ~_select_by_quote_state("{}")
    is_terminated = (line_no <= col("last_end")) & (
        line_no - first_line < MOST_RECORD_LINES
    )
    sorted_lines = sort_array(
        collect_list(when(is_terminated, struct("line_no", "line")))
    )["line"]
    record_text = when(every(is_terminated), array_join(sorted_lines, "\n"))
    merged_records = materialize(
        record_lines.filter(~is_single_line)
        .groupBy("file_name", "first_line")
        .agg(
            min_by(struct("block", "line", *extra_columns), "line_no").alias("first"),
            record_text.alias("text"),
        )
        .select("file_name", first_line.alias("line_no"), "first.*", "text")
        .withColumn("line", coalesce("text", "line"))
        .drop("text")
    )
    records = (
        record_lines.filter(is_single_line)
        .select(merged_records.columns)
        .union(merged_records)
    )

    column_names = split_cells(regexp_replace("line", r"\r\z", ""))
    header = (
        when(has_unclosed_quote(col("line")), array())
        .otherwise(column_names)
        .alias("header")
    )
    headers = records.filter(line_no == 1).select("file_name", header)
    headers_by_block = blocks.select(_BLOCK_KEYS).join(headers, "file_name")
    return join_group_totals(records, materialize(headers_by_block), _BLOCK_KEYS).drop(
        "block"
    )


def _scan_lines(lines: DataFrame) -> DataFrame:
    """Compute each line's ending quote state and previous record end, for both block start states."""
    line, line_no = col("line"), col("line_no")
    block_window = Window.partitionBy(_BLOCK_KEYS).orderBy("line_no")
    line_without_bom = when(
        line_no == 1, regexp_replace(line, r"\A\ufeff", "")
    ).otherwise(line)
    transitions = lines.withColumn("line", line_without_bom).withColumns(
        {
            "block": floor(line_no / BLOCK_LINES),
            "from_outside": has_unclosed_quote(line),
            "from_inside": ~line.contains('"')
            | has_unclosed_quote(concat(lit('"'), line)),
        }
    )
    record_ends = {
        f"ended_{state}": _last_record_end(state).over(
            _preceding_rows_window(block_window)
        )
        for state in _QUOTE_STATE_COLUMNS
    }
    return _compose_transitions(transitions, block_window).withColumns(record_ends)


def _scan_blocks(scanned_lines: DataFrame) -> DataFrame:
    """Compute each block's starting quote state, and the last record end before it and in its file."""
    blocks = scanned_lines.groupBy(_BLOCK_KEYS).agg(
        *(max_by(state, "line_no").alias(state) for state in _QUOTE_STATE_COLUMNS),
        *(
            _last_record_end(state).alias(f"ended_{state}")
            for state in _QUOTE_STATE_COLUMNS
        ),
    )
    file_window = Window.partitionBy("file_name")
    ordered_window = file_window.orderBy("block")
    last_end = F.max(_select_by_quote_state("ended_{}"))
    return (
        _compose_transitions(blocks, ordered_window)
        .withColumn("starts_inside", lag("from_outside", 1, False).over(ordered_window))
        .select(
            *_BLOCK_KEYS,
            "starts_inside",
            last_end.over(_preceding_rows_window(ordered_window)).alias("ended_before"),
            zeroifnull(last_end.over(file_window)).alias("last_end"),
        )
    )


def _compose_transitions(transitions: DataFrame, order: WindowSpec) -> DataFrame:
    """Replace each row's quote state transition with the cumulative transition through that row.

    A transition either preserves the state, flips it, or forces it to a fixed value. The result is
    therefore the last forced value, inverted once for each subsequent flip.
    """
    outside, inside, flipped = map(col, (*_QUOTE_STATE_COLUMNS, "flipped"))
    running_window = order.rowsBetween(Window.unboundedPreceding, 0)
    forced = last(when(outside == inside, outside != flipped), ignorenulls=True).over(
        running_window
    )
    return (
        transitions.withColumn(
            "flipped",
            F.sum((outside & ~inside).cast("int")).over(running_window) % 2 == 1,
        )
        .withColumn("forced", forced)
        .withColumns(
            {
                state: coalesce("forced", lit(starts_inside)) != flipped
                for state, starts_inside in zip(
                    _QUOTE_STATE_COLUMNS, (False, True), strict=True
                )
            }
        )
        .drop("flipped", "forced")
    )


def _last_record_end(state_column: str) -> Column:
    return F.max(when(~col(state_column), col("line_no")))


def _select_by_quote_state(name: str) -> Column:
    outside, inside = (col(name.format(state)) for state in _QUOTE_STATE_COLUMNS)
    return when(col("starts_inside"), inside).otherwise(outside)


def _preceding_rows_window(order: WindowSpec) -> WindowSpec:
    return order.rowsBetween(Window.unboundedPreceding, -1)
