"""Classify URLs against blocklists and allowlists of any size.

Each URL is expanded into the host suffixes and path prefixes that a rule could match. These lookup
expressions are prefiltered on a four-byte SHA-256 prefix, using a table small enough for Spark to
broadcast even with millions of rules. The few remaining candidates are joined on the full digest.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    from_json,
    isnull,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    spark_partition_id,
    split,
    struct,
    substring,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from rootzone.llm.corpus import let, lower_ascii, unique_column_name
from rootzone.llm.staging import stage, staged
from rootzone.operators.skew import compute_group_sizes, get_top_skewed_groups
from rootzone.workspace import compute_aggregates, literal_table

ALLOW, BLOCK = VERDICTS = ("allow", "block")
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
PREFIX_BYTES = 4
LONGEST_RULE_HOST, LONGEST_RULE_PATH = 253, 2048

_ADDRESS_COLUMNS = ["host", "path"]


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a small rule table for :func:`classify_urls` from (verdict, host, path) tuples."""
    return literal_table(spark, rules, "verdict string, host string, path string")


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Parse each ``url`` into ``host`` and ``path``, and add the matching ``rule`` and ``verdict``.

    The host follows the first ``://`` and is ASCII-lowercased. The path follows the host, up to
    ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. No rows are dropped.

    A rule matches its ``host`` and all subdomains when the path starts with its ``path`` (null
    matches any). The longest rule wins; ties go to the longer host, then to ``block``. If no rule
    matches, ``rule`` is null and the verdict is ``default``. Duplicate rules are ignored. A rule
    that can never match, or has an unknown ``verdict``, raises ``ValueError``.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default must be one of {VERDICTS}, not {default!r}")
    url = coalesce(col("url"), lit(""))
    parsed_pages = pages.withColumns(
        {
            "host": lower_ascii(regexp_extract(url, HOST_AND_PATH_PATTERN, 1)),
            "path": regexp_extract(url, HOST_AND_PATH_PATTERN, 2),
        }
    )
    classified_pages = _join_decisions(
        parsed_pages, _compute_decisions(parsed_pages, rules)
    )
    return classified_pages.withColumn("verdict", coalesce("verdict", lit(default)))


def _join_decisions(pages: DataFrame, decisions: DataFrame) -> DataFrame:
    """Join ``rule`` and ``verdict`` onto each page without sending a hot key to a single task.

    Decisions for hot keys are broadcast by digest, which bounds their size. Their pages need no
    further match, so they are salted by input partition id to avoid skew in the sort-merge join.
    """
    hot_col, decision_col, salt_col = (
        unique_column_name(pages, name) for name in ("crowded", "decision", "lane")
    )
    digest = _digest(concat(*_ADDRESS_COLUMNS))
    default_salt = xxhash64(*_ADDRESS_COLUMNS)
    hot_decisions = decisions.filter("crowded").select(
        struct(digest.alias("digest"), "rule", "verdict").alias(hot_col)
    )
    # Prevent an automatic broadcast: decisions scale with the input but compress well on disk.
    salted_decisions = decisions.select(
        struct("*", default_salt.alias(salt_col)).alias(decision_col)
    ).hint("merge")
    result_columns = {
        name: coalesce(col(hot_col)[name], col(decision_col)[name])
        for name in ("rule", "verdict")
    }
    return (
        pages.join(broadcast(hot_decisions), digest == col(hot_col)["digest"], "left")
        .withColumn(
            salt_col,
            when(isnull(hot_col), default_salt).otherwise(spark_partition_id()),
        )
        .join(
            salted_decisions,
            [
                col(key) == col(decision_col)[key]
                for key in (*_ADDRESS_COLUMNS, salt_col)
            ],
            "left",
        )
        .withColumns(result_columns)
        .drop(hot_col, decision_col, salt_col)
    )


@staged
def _compute_decisions(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Run :func:`_select_matching_rules` and flag hot keys as ``crowded``, at most one per task."""
    rules = _compile_rules(rules)
    addresses = stage(
        compute_group_sizes(pages.select(_ADDRESS_COLUMNS), _ADDRESS_COLUMNS)
    )
    matches = _select_matching_rules(addresses, rules)
    if (hot_keys := get_top_skewed_groups(addresses)) is None:
        return matches.withColumn("crowded", lit(False))
    return matches.join(
        hot_keys.select(*_ADDRESS_COLUMNS, lit(True).alias("crowded")),
        _ADDRESS_COLUMNS,
        "full",
    )


def _select_matching_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence compiled rule and its verdict for each matched address."""
    prefix = substring("digest", 1, PREFIX_BYTES).alias("prefix")
    precedence = struct(length("rule"), "host_length", "verdict", "rule")
    return (
        addresses.withColumn("expression", explode(_lookup_expressions(rules)))
        .select("host", "path", _digest(col("expression")).alias("digest"))
        .select("*", prefix)
        .join(stage(rules.select(prefix).distinct()), "prefix", "left_semi")
        .join(rules.drop("shape"), "digest")
        .groupBy("host", "path")
        .agg(F.max(precedence).alias("winner"))
        .select("host", "path", "winner.rule", "winner.verdict")
    )


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Validate and deduplicate the rules, and add each rule's digest and shape."""
    host = lower_ascii(col("host"))
    path = coalesce(col("path"), lit(""))
    is_valid = (
        col("verdict").isin(*VERDICTS)
        & host.rlike(rf"\A[^/?#]{{1,{LONGEST_RULE_HOST}}}\z")
        & path.rlike(rf"\A(/[^?#]{{0,{LONGEST_RULE_PATH - 1}}})?\z")
    )
    if (
        invalid_rule := rules.filter(~is_valid.eqNullSafe(True))
        .select("verdict", "host", "path")
        .first()
    ):
        raise ValueError(f"Not a usable rule: {tuple(invalid_rule)}")
    shape = struct(
        size(split(host, r"\.")).alias("labels"),
        length(path).alias("length"),
        path.endswith("/").alias("folder"),
    )
    normalized_rules = rules.select(
        concat(host, path).alias("rule"),
        length(host).alias("host_length"),
        shape.alias("shape"),
        "verdict",
    )
    return stage(normalized_rules.distinct().withColumn("digest", _digest(col("rule"))))


def _lookup_expressions(rules: DataFrame) -> Column:
    """Build an address's lookup keys, one per rule shape. Rule length limits bound their number."""
    shapes_json = compute_aggregates(rules, shapes=to_json(collect_set("shape")))[
        "shapes"
    ]
    shapes = from_json(
        lit(shapes_json), "array<struct<labels int, length int, folder boolean>>"
    )

    def build_key(labels: Column, shape: Column) -> Column:
        path = substring("path", lit(1), shape["length"])
        matches_shape = (
            (size(labels) >= shape["labels"])
            & (length(path) == shape["length"])
            & (path.endswith("/") == shape["folder"])
        )
        suffix = array_join(F.slice(labels, -shape["labels"], shape["labels"]), ".")
        return when(matches_shape, concat(suffix, path))

    return array_compact(
        let(
            split("host", r"\."),
            lambda labels: transform(shapes, lambda s: build_key(labels, s)),
        )
    )


def _digest(expression: Column) -> Column:
    return unhex(sha2(expression, 256))
