"""Dividing a table or view of one SQLite file among readers. Tasks do this, a bounded part each.

Rows are divided by ranges of a key: the row id, the primary key of a table without row ids, or a
column by which SQLite can search a view. Every border is a key that exists, in SQLite's own order,
so no row is lost or doubled whatever the key's types, collation and gaps.
"""

import os
import pickle
import sqlite3
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing
from dataclasses import astuple, dataclass, replace
from itertools import islice
from pathlib import Path

import pyarrow as pa

# A task counts off this many shares. It cuts the rest of its range by guesses, for further tasks.
WALKED_SHARES = 64
GUESSES = 256
# A slice of a view without a key has to skip all rows before it, so there should be few.
MAX_SUBSPLITS = 32

_ROWID_ALIASES = ("rowid", "_rowid_", "oid")


def quoted(name: str) -> str:
    """A name for SQL. In double quotes, SQLite would take an unknown one for a text."""
    return "`" + name.replace("`", "``") + "`"


def connect(file: str) -> closing[sqlite3.Connection]:
    """Open ``file`` read-only."""
    return closing(sqlite3.connect(f"{Path(file).as_uri()}?mode=ro", uri=True))


def stamp(file: str) -> tuple:
    """Sizes and times that change whenever the content of the database does."""
    found = [os.stat(path) for path in (file, f"{file}-wal") if os.path.exists(path)]
    return tuple((entry.st_size, entry.st_mtime_ns) for entry in found if entry.st_size)


def table_names(connection: sqlite3.Connection) -> list[str]:
    """The tables and views, without SQLite's own."""
    own = "name GLOB 'sqlite_*'"
    listing = (
        f"SELECT name FROM sqlite_master WHERE type IN ('table', 'view') AND NOT {own}"
    )
    return sorted(name for (name,) in connection.execute(listing))


def declared_columns(connection: sqlite3.Connection, table: str) -> dict[str, str]:
    """The declared type of each column, generated ones included."""
    listing = "SELECT name, type FROM pragma_table_xinfo(?) WHERE hidden != 1"
    return dict(connection.execute(listing, [table]))


@dataclass(frozen=True)
class InputSplit:
    """The rows with a ``key`` from ``low`` up to before ``high``, or those that a ``clause`` picks.

    A share with a ``version`` relies on the order of rows, which only that SQLite is sure to keep.
    """

    file: str
    stamp: tuple
    table: str
    key: tuple[str, ...] = ()
    low: tuple = ()
    high: tuple = ()
    clause: str = ""
    version: str | None = None

    def packed(self) -> bytes:
        """The share as a value that can stand in a column."""
        return pickle.dumps(astuple(self))

    def connect(self) -> closing[sqlite3.Connection]:
        """Open the file. Readers have no transaction in common, so it must not have changed."""
        if stamp(self.file) != self.stamp:
            raise RuntimeError(
                f"The database {self.file} changed while it was being read"
            )
        if self.version not in (None, sqlite3.sqlite_version):
            raise RuntimeError(
                f"The view {self.table} needs a key, or one SQLite on all executors"
            )
        return connect(self.file)

    def select(
        self, cells: str, condition: str = "1", values: Sequence = ()
    ) -> tuple[str, list]:
        """A statement for those of the share's rows that meet ``condition``, and its values."""
        clause = f"WHERE {self.within()}" if self.low else self.clause
        rows = f"SELECT * FROM {quoted(self.table)} {clause}"
        return f"SELECT {cells} FROM ({rows}) WHERE {condition}", [
            *self.low,
            *self.high,
            *values,
        ]

    def within(self, from_low: str = ">=") -> str:
        """The condition on the key, whose values are ``low`` and then ``high``."""
        ends = ((from_low, self.low), ("<", self.high))
        return " AND ".join(self.compared(sign, len(end)) for sign, end in ends if end)

    def compared(self, sign: str, n_columns: int) -> str:
        """A comparison of the first columns of the key with as many values."""
        return (
            f"({', '.join(self.key[:n_columns])}) {sign} ({', '.join('?' * n_columns)})"
        )


def deserialize_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[InputSplit]:
    """The shares in the column ``share``."""
    for batch in batches:
        for packed in batch["share"].to_pylist():
            yield InputSplit(*pickle.loads(packed))


def subdivide_split(share: InputSplit, size: int) -> Iterator[tuple[InputSplit, bool]]:
    """Parts of about ``size`` rows, or else marked as still to be divided."""
    with share.connect() as connection:
        if share.low:
            yield from _split_key_ranges(connection, share, size)
        elif key := share.key or _find_key(connection, share.table):
            table, order = quoted(share.table), ", ".join(key)
            keyless = replace(share, clause=f"WHERE {key[0]} IS NULL")
            if (
                key[0] not in _ROWID_ALIASES
                and connection.execute(*keyless.select("1")).fetchone()
            ):
                yield keyless, False
            least = f"SELECT {order} FROM {table} WHERE {key[0]} NOT NULL ORDER BY {order} LIMIT 1"
            if low := connection.execute(least).fetchone():
                yield from _split_key_ranges(
                    connection, replace(share, key=key, low=low), size
                )
        else:
            (n_rows,) = connection.execute(*share.select("count(*)")).fetchone()
            size = max(size, -(-n_rows // MAX_SUBSPLITS))
            for first in range(0, n_rows, size):
                clause = f"LIMIT {size} OFFSET {first}"
                yield replace(
                    share, clause=clause, version=sqlite3.sqlite_version
                ), False


def _find_key(connection: sqlite3.Connection, table: str) -> tuple[str, ...]:
    def ask(statement: str) -> list:
        return [row[0] for row in connection.execute(statement, [table])]

    names = list(declared_columns(connection, table))
    if ask("SELECT 1 FROM sqlite_master WHERE type = 'view' AND name = ?"):
        return next(
            ((c,) for c in map(quoted, names) if _is_searchable(connection, table, c)),
            (),
        )
    # Only a table without row ids is an index itself.
    if primary := ask("SELECT name FROM pragma_index_info(?)"):
        return tuple(map(quoted, primary))
    return tuple(
        alias for alias in _ROWID_ALIASES if alias not in map(str.lower, names)
    )[:1]


def _is_searchable(connection: sqlite3.Connection, view: str, column: str) -> bool:
    probe = f"SELECT {column} FROM {quoted(view)} WHERE {column} > ? ORDER BY {column}"
    steps = [row[-1] for row in connection.execute(f"EXPLAIN QUERY PLAN {probe}", [0])]
    return all(step.startswith("SEARCH") for step in steps) and ">?" in steps[0]


def _split_key_ranges(
    connection: sqlite3.Connection, share: InputSplit, size: int
) -> Iterator[tuple[InputSplit, bool]]:
    def seek(
        start: tuple, sign: str, skipped: int = 0, direction: str = "ASC"
    ) -> tuple | None:
        """A key from ``start`` on, provided that it lies beyond the last border."""
        order = ", ".join(f"{column} {direction}" for column in share.key)
        found = connection.execute(
            f"SELECT {share.compared('>', len(low))}, {', '.join(share.key)}"
            f" FROM {quoted(share.table)} WHERE {replace(share, low=start).within(sign)}"
            f" ORDER BY {order} LIMIT 1 OFFSET {skipped}",
            [*low, *start, *share.high],
        ).fetchone()
        return found[1:] if found and found[0] else None

    low = share.low
    for _ in range(WALKED_SHARES):
        border = seek(low, ">", size - 1)
        yield replace(share, low=low, high=border or share.high), False
        if not (low := border):
            return
    last = seek(low, ">", direction="DESC") or low
    # How far the walk came suggests how much is left. A part should take about half such a walk.
    passed = sum(not seek(guess, ">=") for guess in _interpolate_keys(share.low, last))
    n_parts = max(2, 2 * (GUESSES - passed) // max(passed, 1))
    stride = -(-GUESSES // n_parts)
    for guess in islice(_interpolate_keys(low, last), stride - 1, None, stride):
        if border := seek(guess, ">="):
            yield replace(share, low=low, high=border), True
            low = border
    yield replace(share, low=low), True


def _interpolate_keys(first: tuple, last: tuple) -> Iterator[tuple]:
    """Evenly spaced starts of keys, in the first column in which the two keys differ."""
    for place, (low, high) in enumerate(zip(first, last, strict=True)):
        if low != high:
            return ((*first[:place], value) for value in _interpolate_values(low, high))
    return iter(())


def _interpolate_values(low: object, high: object) -> list:
    match low, high:
        case int(), int():
            return [
                low + (high - low) * step // GUESSES for step in range(1, GUESSES + 1)
            ]
        case (int() | float(), int() | float()):
            return [
                low + (high - low) * step / GUESSES for step in range(1, GUESSES + 1)
            ]
        case str(), str():
            guesses = _interpolate_values(low.encode(), high.encode())
            return [guess.decode(errors="replace") for guess in guesses]
        case bytes(), bytes():
            prefix = os.path.commonprefix([low, high])
            ends = (
                int.from_bytes(end[len(prefix) :][:3].ljust(3, b"\0"))
                for end in (low, high)
            )
            return [prefix + guess.to_bytes(3) for guess in _interpolate_values(*ends)]
    return []
