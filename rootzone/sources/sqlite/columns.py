"""Column type inference for SQLite, where each cell is dynamically typed.

A declared type is only a hint: an integer column may hold 3.7 or an empty string. The type is
therefore inferred from the stored values. A value that the inferred type cannot represent is a
*type mismatch* and is read as null.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from enum import IntFlag, auto
from typing import Self

import pyarrow as pa

from rootzone.sources.pushdown import Filter
from rootzone.sources.sqlite.shares import quoted


class CellType(IntFlag):
    """Flags for the type of a stored value. A wide integer would lose precision as a double."""

    INTEGER = auto()
    WIDE_INTEGER = auto()
    WHOLE_REAL = auto()
    FRACTION = auto()
    TEXT = auto()
    BLOB = auto()


_INTEGERS = CellType.INTEGER | CellType.WIDE_INTEGER
_REALS = CellType.WHOLE_REAL | CellType.FRACTION
_COMPATIBLE_CELL_TYPES = {
    pa.int64(): _INTEGERS | CellType.WHOLE_REAL,
    pa.float64(): CellType.INTEGER | _REALS,
    pa.string(): ~CellType.BLOB,
    pa.binary(): CellType.TEXT | CellType.BLOB,
}
_SQL_TYPES = {
    pa.int64(): "INTEGER",
    pa.float64(): "REAL",
    pa.string(): "TEXT",
    pa.binary(): "BLOB",
}

_PREDICATE_TEMPLATES = {
    "EqualTo": "{} = ?",
    "EqualNullSafe": "{} IS ?",
    "GreaterThan": "{} > ?",
    "GreaterThanOrEqual": "{} >= ?",
    "LessThan": "{} < ?",
    "LessThanOrEqual": "{} <= ?",
    "In": "{} IN ({marks})",
    "IsNull": "{} IS NULL",
    "IsNotNull": "{} NOT NULL",
    "StringStartsWith": "instr({}, ?) = 1",
    "StringContains": "instr({}, ?) > 0",
}
MAX_FILTER_VALUES = 1000


def cell_type_sql(name: str) -> str:
    """Return SQL for the :class:`CellType` of each value in a column. Nulls evaluate to null."""
    column_sql = quoted(name)
    fits_real, fits_integer = (
        f"CAST({column_sql} AS {sql_type}) = {column_sql}"
        for sql_type in ("REAL", "INTEGER")
    )
    return (
        f"CASE typeof({column_sql})"
        f" WHEN 'integer' THEN iif({fits_real}, {CellType.INTEGER}, {CellType.WIDE_INTEGER})"
        f" WHEN 'real' THEN iif({fits_integer}, {CellType.WHOLE_REAL}, {CellType.FRACTION})"
        f" WHEN 'text' THEN {CellType.TEXT} WHEN 'blob' THEN {CellType.BLOB} END"
    )


@dataclass(frozen=True)
class StoredColumn:
    """A column with its observed cell types (``cells``) and the Arrow ``type`` it is read as."""

    name: str
    cells: CellType
    type: pa.DataType

    @classmethod
    def of(cls, name: str, declared_type: str, cell_types: CellType) -> Self:
        """Create a column with an inferred type that represents all of its numbers losslessly.

        A mix of fractions and wide integers can only be represented as strings. In a column
        declared as numeric, text is a type mismatch. In any other column, numbers mixed with text
        are read as strings.
        """

        def declared_as(*keywords: str) -> bool:
            return any(keyword in declared_type.upper() for keyword in keywords)

        if not declared_as("INT", "REAL", "FLOA", "DOUB", "NUMERIC", "DEC"):
            if CellType.BLOB in cell_types and not declared_as("CHAR", "CLOB", "TEXT"):
                return cls(name, cell_types, pa.binary())
            if not cell_types or cell_types & (CellType.TEXT | CellType.BLOB):
                return cls(name, cell_types, pa.string())
        prefer_integer = declared_as("INT") or not (
            declared_as("REAL", "FLOA", "DOUB", "NUM", "DEC") or cell_types & _REALS
        )
        candidates = [pa.int64(), pa.float64()][:: 1 if prefer_integer else -1]
        numeric_types = cell_types & (_INTEGERS | _REALS)
        return cls(
            name,
            cell_types,
            next(
                (t for t in candidates if numeric_types in _COMPATIBLE_CELL_TYPES[t]),
                pa.string(),
            ),
        )

    def narrowed_to(self, target_type: pa.DataType | None) -> Self:
        """Return the column adapted to ``target_type``, so a later cast cannot truncate values."""
        if target_type == pa.string():
            return type(self)(self.name, self.cells, target_type)
        if target_type is None or self.type not in (pa.int64(), pa.float64()):
            return self
        read_type = pa.int64() if pa.types.is_integer(target_type) else pa.float64()
        return type(self)(self.name, self.cells, read_type)

    @property
    def has_misfits(self) -> bool:
        """Whether the column contains values that its type cannot represent."""
        return self.cells not in _COMPATIBLE_CELL_TYPES[self.type]

    def value(self) -> str:
        """Return SQL for the typed value, omitting the cast where possible so indexes apply."""
        column_sql = quoted(self.name)
        native_types = {pa.int64(): _INTEGERS, pa.float64(): _REALS}.get(self.type)
        if native_types and self.cells in native_types:
            return column_sql
        cast_sql = f"CAST({column_sql} AS {_SQL_TYPES[self.type]})"
        if self.type == pa.string() and self.cells & _REALS:
            # Casting REAL to TEXT would keep only 15 significant digits.
            cast_sql = (
                f"iif(typeof({column_sql}) = 'real', quote({column_sql}), {cast_sql})"
            )
        return (
            f"iif({self.is_misfit()}, NULL, {cast_sql})"
            if self.has_misfits
            else cast_sql
        )

    def is_misfit(self) -> str:
        """Return a SQL predicate matching values that the column's type cannot represent."""
        return f"({cell_type_sql(self.name)} & {_COMPATIBLE_CELL_TYPES[self.type]}) = 0"

    def misfit_text(self) -> str:
        """Return SQL that renders a mismatched value as text, and is null for any other value."""
        column_sql = quoted(self.name)
        return f"iif({self.is_misfit()}, iif(typeof({column_sql}) = 'text', {column_sql}, quote({column_sql})), NULL)"


def build_sql_predicate(
    row_filter: Filter,
    columns: Mapping[str, StoredColumn],
    is_utf8: bool,
    fallback: bool = True,
) -> tuple[str, list]:
    """Translate ``row_filter`` into a SQL predicate on the typed values, with bind parameters.

    The predicate keeps every matching row and possibly others, since Spark reapplies all filters.
    A condition that SQLite might evaluate differently from Spark is replaced by the constant
    ``fallback``, which is inverted under NOT so that the row is still kept.
    """
    if row_filter.kind == "Not":
        condition, params = build_sql_predicate(
            row_filter.parts[0], columns, is_utf8, not fallback
        )
        return f"NOT ({condition})", params
    if row_filter.kind in ("And", "Or"):
        operands = [
            build_sql_predicate(child, columns, is_utf8, fallback)
            for child in row_filter.parts
        ]
        combined = f" {row_filter.kind.upper()} ".join(
            f"({condition})" for condition, _ in operands
        )
        return combined or str(int(row_filter.kind == "And")), [
            v for _, params in operands for v in params
        ]

    def is_pushdown_safe(value: object) -> bool:
        if isinstance(value, str):
            return is_utf8 or "Than" not in row_filter.kind
        return value is None or isinstance(value, int | float) and not math.isnan(value)

    is_supported = (
        row_filter.kind in _PREDICATE_TEMPLATES
        and row_filter.column in columns
        and len(row_filter.values) <= MAX_FILTER_VALUES
    )
    if not is_supported or not all(map(is_pushdown_safe, row_filter.values)):
        return str(int(fallback)), []
    column = columns[row_filter.column]
    value_sql = column.value() + (
        " COLLATE BINARY" if column.type == pa.string() else ""
    )
    return _PREDICATE_TEMPLATES[row_filter.kind].format(
        value_sql, marks=", ".join("?" * len(row_filter.values))
    ), [*row_filter.values]
