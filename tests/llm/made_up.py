"""Synthetic text generators and edge-case rows that every corpus operator must handle."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rootzone.workspace import literal_table

SYLLABLES = ["ka", "lo", "mi", "ne", "tur", "sa", "vé", "ri", "on", "del", "ßu", "pa"]

# Column names the operators use internally, plus some that are tricky to resolve.
CONFLICTING_COLUMN_NAMES = (
    "id text_hash row _row ROW_ key size copy range bucket node start spans listed cut computed "
    "unwanted placement decision cohort own_cohort vector count words level a.b "
    "entry parts length hash repeated tree index digest block proof query term terms score decoded"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "One  two\tthree\nfour",
    "one two three four five",
    "no\u00a0break\u2003em\x1fspace\x85here \x00 nul",
    "İstanbul ÉCOLE Straße 漢字 🌳🌳 e\u0301",
    "x" * 5000,
    "again " * 300,
    "again " * 120,
]


def words(rng: random.Random, count: int) -> list[str]:
    """Generate ``count`` random words of one to four syllables."""
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(rng: random.Random, count: int) -> str:
    """Generate a text of ``count`` random words with occasional line breaks."""
    return "".join(word + rng.choices(" \n", [20, 1])[0] for word in words(rng, count))


def join_with_random_whitespace(rng: random.Random, tokens: list[str]) -> str:
    """Concatenate ``tokens``, appending random whitespace to each."""
    return "".join(
        word + rng.choice([" ", " ", " ", "\n", "  ", "\t\r"]) for word in tokens
    )


def replace_random_words(
    rng: random.Random, tokens: list[str], n_edits: int
) -> list[str]:
    """Replace ``n_edits`` randomly chosen tokens with unique words."""
    positions = set(rng.sample(range(len(tokens)), n_edits))
    return [
        f"w{rng.getrandbits(40)}" if i in positions else w for i, w in enumerate(tokens)
    ]


def make_edge_case_rows(first_id: int, shared_text: str) -> list[tuple]:
    """Return ``EDGE_CASE_TEXTS`` twice, plus rows with duplicate, null and extreme IDs.

    ``shared_text`` appears under both duplicate and null IDs.
    """
    rows = list(enumerate(EDGE_CASE_TEXTS * 2, first_id + 1))
    duplicates = [(first_id, shared_text), (None, shared_text), (None, None)] * 2
    return [
        *rows,
        *duplicates,
        (first_id, "same id, other text"),
        (-(2**63), "the least id"),
    ]


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    return literal_table(spark, rows, "doc_id long, text string").repartition(
        partitions
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a column for each of ``CONFLICTING_COLUMN_NAMES``, with its name as its value."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def assert_conflicting_columns_preserved(df: DataFrame, *output_cols: str) -> None:
    """Assert that the :func:`with_clashing_columns` columns not in ``output_cols`` are intact."""
    names = [name for name in CONFLICTING_COLUMN_NAMES if name not in output_cols]
    distinct_rows = df.select([f"`{name}`" for name in names]).distinct().collect()
    assert [list(row) for row in distinct_rows] == [names]
