"""Finding the texts that are near copies of others in their cohort, with built-in functions.

Bands of least window hashes only nominate a pair, since a shared footer can supply a whole band.
The pair is then confirmed on all word pairs of both texts. An edit spoils just two of those, so a
copy with scattered edits stays alike, and a text that adds its own words to a passage does not.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    first,
    get,
    greatest,
    lit,
    min_by,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    transform,
    xxhash64,
)

from rootzone.llm.bloom import apply_bloom_filter
from rootzone.llm.corpus import WORD_PATTERN, document_key, let, text_or_empty
from rootzone.llm.staging import max_group_size, stage, staged
from rootzone.operators.skew import join_group_totals, get_shuffle_partitions

BANDS = 8
BAND_HASHES = 2
NUM_MIN_HASHES = 64
MIN_SIMILARITY_PERCENT = 80

NOMINEES_PER_SALT = 10_000


def compute_lsh_bands(hashes: Column) -> Column:
    """Deal the least ``hashes`` into bands by their remainder, and digest the least of each."""

    def dealt(least: Column) -> Column:
        def band(number: Column) -> Column:
            return F.slice(
                F.filter(least, lambda h: pmod(h, BANDS) == number), 1, BAND_HASHES
            )

        return transform(sequence(lit(0), lit(BANDS - 1)), band)

    bands = let(F.slice(sort_array(hashes), 1, NUM_MIN_HASHES), dealt)
    return transform(F.filter(bands, lambda b: size(b) > 0), lambda b: xxhash64(b))


@staged
def near_copies(members: DataFrame, docs: DataFrame) -> DataFrame:
    """The ``cohort`` and ``text_hash`` of each member that another member stands for.

    ``members`` has a row for each ``cohort`` and ``text_hash``, with the ``n_words`` and ``bands``
    of that text in ``docs``. A band's representative is its member with the least hash. It stands
    for those that have ``ALIKE_PERCENT`` of both their length and their word pairs in common.
    """
    nominated = stage(_find_candidate_pairs(members))
    common = size(array_intersect("pairs", "their_pairs"))
    both_sizes = size("pairs").cast("long") + size("their_pairs")
    return (
        _join_bigram_sets(nominated, _build_bigram_sets(nominated, docs))
        .filter(let(common, lambda n: _is_similar(n, both_sizes - n)))
        .select(explode("cohorts").alias("cohort"), "text_hash")
        .distinct()
    )


@staged
def _build_bigram_sets(nominated: DataFrame, docs: DataFrame) -> DataFrame:
    """The word ``pairs`` of each text of a nomination, and whether it ``represents`` others.

    No text is shuffled. A Bloom filter of bounded size drops the others where they are read, and
    the copies of a text are merged there too. What passes it by chance goes in the join after.
    """
    roles = nominated.select(posexplode(array("text_hash", "representative")))
    wanted = stage(
        roles.groupBy(col("col").alias("text_hash")).agg(
            (F.max("pos") > 0).alias("represents")
        )
    )
    return (
        apply_bloom_filter(docs.select(*document_key(), "text"), wanted, "text_hash")
        .groupBy("text_hash")
        .agg(first(_hash_bigrams(text_or_empty())).alias("pairs"))
        .join(wanted, "text_hash")
    )


def _join_bigram_sets(nominated: DataFrame, sets: DataFrame) -> DataFrame:
    """The most nominated representatives, one for each task at most, are salted."""
    limit = max_group_size(nominated, NOMINEES_PER_SALT)
    crowded = nominated.groupBy("representative").count().filter(col("count") > limit)
    heaviest = crowded.orderBy(desc("count")).limit(
        get_shuffle_partitions(sets.sparkSession)
    )
    heaviest = broadcast(stage(heaviest))
    salts = coalesce(ceil(col("count") / limit), lit(1))
    own = (
        nominated.join(sets, "text_hash")
        .join(heaviest, "representative", "left")
        .withColumn("salt", pmod("text_hash", salts))
    )
    theirs = (
        sets.filter("represents")
        .select(
            col("text_hash").alias("representative"), col("pairs").alias("their_pairs")
        )
        .join(heaviest, "representative", "left")
        .withColumn("salt", explode(sequence(lit(0), salts - 1)))
    )
    return own.join(theirs, ["representative", "salt"])


def _find_candidate_pairs(members: DataFrame) -> DataFrame:
    """Each text, each ``representative`` of about its length, and the ``cohorts`` of the two."""
    keys = ["cohort", "band"]
    entries = members.select(
        "cohort", "text_hash", "n_words", explode("bands").alias("band")
    )
    shared_bands = (
        entries.groupBy(*keys)
        .agg(
            F.min("text_hash").alias("representative"),
            min_by("n_words", "text_hash").alias("their_words"),
            count("*").alias("texts"),
        )
        .filter(col("texts") > 1)
    )
    lengths = ("n_words", "their_words")
    return (
        join_group_totals(entries, shared_bands, keys)
        .filter(col("text_hash") != col("representative"))
        .filter(_is_similar(F.least(*lengths), greatest(*lengths)))
        .groupBy("text_hash", "representative")
        .agg(collect_set("cohort").alias("cohorts"))
    )


def _hash_bigrams(text: Column) -> Column:
    """The distinct hashes of all neighbouring words. The last word is a pair by itself."""

    def hashes(words: Column) -> Column:
        return transform(words, lambda word, place: F.hash(word, get(words, place + 1)))

    return array_distinct(let(regexp_extract_all(text, lit(WORD_PATTERN), 0), hashes))


def _is_similar(part: Column, whole: Column) -> Column:
    return 100 * part.cast("long") >= MIN_SIMILARITY_PERCENT * whole
