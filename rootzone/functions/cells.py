"""Column expressions for splitting a CSV line into cells.

``from_csv`` requires a fixed schema and silently repairs malformed quotes. Each input file has its
own header and malformed lines must be reported, so lines are split into arrays of cells instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_QUOTED_CELL = rf'"{_QUOTED_CONTENT}"[^,]*+'
_COMPLETE_CELL = rf'(?:{_QUOTED_CELL}|(?!")[^,]*+)'


def split_cells(line: Column) -> Column:
    """Split a CSV line into cells. Quoted cells may contain commas and escaped (doubled) quotes."""
    cells = regexp_extract_all(
        concat(lit(","), line), lit(rf",({_QUOTED_CELL}|[^,]*+)")
    )
    return when(line.contains('"'), transform(cells, _unquote)).otherwise(
        split(line, ",")
    )


def has_unclosed_quote(line: Column) -> Column:
    """Return whether the line contains a quoted cell with no closing quote."""
    return line.contains('"') & ~line.rlike(
        rf"\A{_COMPLETE_CELL}(?:,{_COMPLETE_CELL})*+\z"
    )


def _unquote(cell: Column) -> Column:
    content, suffix = (
        regexp_extract(cell, rf'(?s)\A"({_QUOTED_CONTENT})"?(.*)', n) for n in (1, 2)
    )
    unquoted = concat(replace(content, lit('""'), lit('"')), suffix)
    return when(cell.startswith('"'), unquoted).otherwise(cell)
