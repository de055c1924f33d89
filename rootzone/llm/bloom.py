"""Dropping unwanted rows where they are read, by a Bloom filter made of built-in functions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod

KEYS_PER_WORD = 4
MOST_WORDS = 2**21


def apply_bloom_filter(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """All ``rows`` whose 64-bit hash ``key`` is in the stored table ``wanted``, and a few others.

    No row is shuffled. The filter is broadcast, and never has over ``MOST_WORDS`` words: with more
    keys than that has room for, it only lets more of the others through.
    """
    n_words = min(wanted.count() // KEYS_PER_WORD + 1, MOST_WORDS)
    word = pmod(key, lit(n_words)).alias("word")
    bits = expr(
        " | ".join(f"shiftleft(1L, int({key} >> {n}))" for n in (40, 46, 52, 58))
    )
    words = wanted.groupBy(word).agg(bit_or(bits).alias("set_bits"))
    return (
        rows.select("*", word)
        .join(broadcast(words), "word")
        .filter(bits.bitwiseAND(col("set_bits")) == bits)
        .drop("word", "set_bits")
    )
