"""Conversation formatting, with escaping that prevents message text from injecting turns.

The grammar is ChatML, where content is any text without ``<|``::

    conversation = turn*
    turn         = "<|im_start|>" role "\\n" content "<|im_end|>\\n"

Each turn is rendered, parsed back and compared with its source. If they differ, it is rendered
with stronger escaping until it round-trips. Ordinary text is therefore left unchanged.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    elt,
    floor,
    forall,
    isnotnull,
    lit,
    make_valid_utf8,
    octet_length,
    raise_error,
    replace,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

from rootzone.llm.corpus import let, text_or_empty
from rootzone.llm.staging import stage
from rootzone.operators.cleaning import union_feeds
from rootzone.operators.ordering import number_rows_by_range_partition
from rootzone.operators.skew import split_by_groups

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

AMPERSAND, CONTROL, LINE_BREAK = ("&", "&amp;"), ("<|", "&lt;|"), ("\n", "&#10;")

# The escapes applied at each level. The last level always round-trips, as it also escapes "&".
ESCAPE_LEVELS = ((), (CONTROL, LINE_BREAK), (AMPERSAND, CONTROL, LINE_BREAK))

_TURN_SORT_COLUMNS = ["unnumbered", "turn", "role", "text"]


def format_conversations(
    turns: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    max_turns: int = 10_000,
    max_bytes: int = 2**24,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as one row per conversation.

    Returns ``conv_id``, the ``formatted`` text, a ``loss_mask`` with the zero-based ``start`` and
    ``length`` in UTF-8 bytes of each text from a trained role, and ``n_escaped``, the number of
    turns that needed escaping. A conversation exceeding ``max_turns`` turns or ``max_bytes`` of
    text is split so that no task has to hold all of it: ``is_whole`` is false, and there is one row
    per ``part``, identified by the number of preceding turns. Only a part's last turn can push it
    over ``max_bytes``.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role
    and then text, and duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form
    one conversation. Invalid UTF-8 bytes become the replacement character.
    """
    if min(max_turns, max_bytes) < 1:
        raise ValueError("max_turns and max_bytes must be positive")
    cleaned = turns.select(
        "conv_id",
        col("turn").isNull().alias("unnumbered"),
        "turn",
        make_valid_utf8(coalesce(col("role"), lit(""))).alias("role"),
        make_valid_utf8(text_or_empty()).alias("text"),
    )
    size = octet_length("text")
    exceeds_limit = ((count("*") > max_turns) | (F.sum(size) > max_bytes)).alias(
        "beyond"
    )
    oversized_ids = stage(
        cleaned.groupBy("conv_id").agg(exceeds_limit).filter("beyond").select("conv_id")
    )
    single_part_columns = {"part": lit(0).cast("long"), "is_whole": lit(True)}
    if oversized_ids.isEmpty():
        return _assemble_conversations(cleaned, ["conv_id"], trained_roles).withColumns(
            single_part_columns
        )

    within_limit, oversized = split_by_groups(cleaned, oversized_ids, ["conv_id"])
    numbered = number_rows_by_range_partition(
        oversized, ["conv_id"], _TURN_SORT_COLUMNS, "place"
    )
    chunk_window = Window.partitionBy("conv_id", "stretch").orderBy("place")
    parts = (
        numbered.withColumn("stretch", floor(col("place") / max_turns))
        .withColumn("piece", floor((F.sum(size).over(chunk_window) - size) / max_bytes))
        .withColumn(
            "part",
            F.min("place").over(Window.partitionBy("conv_id", "stretch", "piece")),
        )
    )
    return union_feeds(
        _assemble_conversations(within_limit, ["conv_id"], trained_roles).withColumns(
            single_part_columns
        ),
        _assemble_conversations(parts, ["conv_id", "part"], trained_roles).withColumn(
            "is_whole", lit(False)
        ),
    )


def _assemble_conversations(
    turns: DataFrame, keys: Sequence[str], trained_roles: Sequence[str]
) -> DataFrame:
    """Render and concatenate turns by ``keys``. The round-trip check runs before the shuffle."""
    size = octet_length("rendered").cast("long")
    header_size = octet_length(substring_index("rendered", "\n", 1)) + 1
    turn_window = Window.partitionBy(*keys).orderBy(*_TURN_SORT_COLUMNS)
    offset = (
        F.sum(size).over(turn_window.rowsBetween(Window.unboundedPreceding, 0)) - size
    )
    span = struct(
        (col("offset") + header_size).alias("start"),
        (size - header_size - len(TURN_END)).alias("length"),
    )
    sorted_turns = sort_array(collect_list(struct("offset", "rendered")))
    is_trained_role = col("role").isin(*trained_roles)
    return (
        turns.withColumn("level", _min_escape_level(col("role"), col("text")))
        .repartition(*keys)
        .withColumn(
            "rendered", _render_at_level(col("level"), col("role"), col("text"))
        )
        .withColumn("offset", offset)
        .groupBy(*keys)
        .agg(
            array_join(sorted_turns["rendered"], "").alias("formatted"),
            sort_array(collect_list(when(is_trained_role, span))).alias("loss_mask"),
            count_if(col("level") > 0).alias("n_escaped"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse each turn's unescaped ``role`` and ``text``. Return null if the input is malformed."""

    def parse_turn(segment: Column) -> Column:
        body = substr(segment, lit(len(TURN_START) + 1))
        is_valid = (
            segment.startswith(TURN_START)
            & body.contains("\n")
            & ~body.contains(CONTROL[0])
        )
        return when(is_valid, let(split(body, "\n", 2), unescape_fields))

    def unescape_fields(fields: Column) -> Column:
        return _turn(unescape(fields[0]), unescape(fields[1]))

    def parse_conversation(segments: Column) -> Column:
        turns = transform(F.slice(segments, 1, F.size(segments) - 1), parse_turn)
        is_terminated = element_at(segments, -1) == ""
        return let(
            turns,
            lambda parsed: when(is_terminated & forall(parsed, isnotnull), parsed),
        )

    return let(split(formatted, rf"\Q{TURN_END}\E"), parse_conversation)


def extract_masked_texts(formatted: Column, loss_mask: Column) -> Column:
    """Return the unescaped texts covered by the loss mask, in order."""

    def extract_span(data: Column, span: Column) -> Column:
        return unescape(
            substring(data, span["start"] + 1, span["length"]).cast("string")
        )

    return let(
        formatted.cast("binary"),
        lambda d: transform(loss_mask, lambda s: extract_span(d, s)),
    )


def unescape(content: Column) -> Column:
    """Restore the original text from escaped ``content``."""
    return _replace(
        content, [(escaped, plain) for plain, escaped in reversed(ESCAPE_LEVELS[-1])]
    )


def _min_escape_level(role: Column, text: Column) -> Column:
    """Return the lowest index in ``ESCAPE_LEVELS`` at which the turn round-trips exactly."""
    expected = array(_turn(role, text))
    attempts = [
        when(parse_turns(_render_turn(role, text, escapes)) == expected, level)
        for level, escapes in enumerate(ESCAPE_LEVELS)
    ]
    return coalesce(
        *attempts, raise_error("A turn does not survive being parsed again")
    )


def _render_at_level(level: Column, role: Column, text: Column) -> Column:
    return elt(
        level + 1, *(_render_turn(role, text, escapes) for escapes in ESCAPE_LEVELS)
    )


def _render_turn(
    role: Column, text: Column, escapes: Sequence[tuple[str, str]]
) -> Column:
    """Render one turn. Line breaks are escaped only in the role, where they act as a delimiter."""
    content = _replace(text, [escape for escape in escapes if escape != LINE_BREAK])
    header = concat(lit(TURN_START), _replace(role, escapes), lit("\n"))
    return concat(header, content, lit(TURN_END))


def _replace(text: Column, replacements: Sequence[tuple[str, str]]) -> Column:
    return reduce(
        lambda acc, pair: replace(acc, lit(pair[0]), lit(pair[1])), replacements, text
    )


def _turn(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))
