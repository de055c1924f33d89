"""Quality filtering of documents whose statistics are outliers for their language and source."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    isnotnull,
    lit,
    posexplode,
    sqrt,
    to_json,
    when,
    zeroifnull,
)

from rootzone.functions.logic import first_match
from rootzone.llm.copies import near_copies
from rootzone.llm.corpus import DOC_KEY_COLUMNS, document_key, text_or_empty, without
from rootzone.llm.robust_covariance import (
    chi_square_quantile,
    fit_estimates,
    squared_distance,
)
from rootzone.llm.staging import stage, staged
from rootzone.llm.text_statistics import text_statistics
from rootzone.operators.cleaning import union_feeds

GLOBAL_COHORT = "[]"

# Maps each feature, transformed to be roughly normal, to a lower bound on its spread.
# Without the bound, a single symbol would reject a document from a source that otherwise has none.
FEATURES = {
    "ln(word_chars / n_words)": 0.07,
    "ln(1 + n_distinct_words) / ln(1 + n_words)": 0.03,
    "sqrt(n_symbols / word_chars)": 0.035,
    "sqrt(n_non_letters / word_chars)": 0.1,
    "sqrt(n_dup_lines / n_lines)": 0.14,
    "sqrt(n_repeat_words / n_words)": 0.2,
}


@dataclass(frozen=True)
class QualityRules:
    """Settings for the base rules and for outlier detection among the documents that pass them.

    Each cohort's estimate is fitted on the most tightly clustered ``support`` fraction of its
    documents, and requires at least ``min_cohort`` documents. A document is an outlier if the tail
    probability of its distance, assuming normally distributed data, is below ``false_alarm``.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    support: float = 0.75
    min_cohort: int = 30
    false_alarm: float = 1e-5

    def __post_init__(self):
        if self.min_words < 1 or not 0 < self.false_alarm < 1:
            raise ValueError(
                "min_words must be positive, and false_alarm must lie in (0, 1)"
            )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, text statistics, ``base_failed``, ``distance`` and ``kept``.

    A document fails the base rules if it is too short (including null and blank texts) or too
    repetitive. The rest are scored by robust Mahalanobis ``distance`` from the documents with the
    same ``lang`` and ``source``, treating null as a regular value. If that cohort is too small,
    scoring falls back to the language, and then to the whole corpus regardless of its size.
    ``judged_by`` records the level used (``source``, ``language`` or ``corpus``), and
    ``converged`` indicates whether the fit for that estimate converged.

    Duplicate rows get the same result. All exact duplicates of a text, and nearly all of its near
    duplicates within a language, count as one document during fitting. Texts that only share a
    passage are counted separately.
    """
    return _apply_quality_rules(docs, rules).drop(*DOC_KEY_COLUMNS, "own_cohort")


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`evaluate_quality`, unchanged."""
    rejected = _apply_quality_rules(docs, rules).filter(~col("kept"))
    return without(docs, rejected, own_cohort=_cohort_key("lang", "source"))


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    doc_stats = stage(
        docs.select(
            "doc_id",
            *document_key(),
            _cohort_key("lang", "source").alias("own_cohort"),
            _cohort_key("lang").alias("wider_cohort"),
            inline(array(text_statistics(text_or_empty()))),
        )
    ).withColumn("base_failed", (n_words < rules.min_words) | is_repetitive)
    feature_vector = when(~col("base_failed"), array(*map(expr, FEATURES))).alias(
        "vector"
    )

    points = _points(
        doc_stats.filter(~col("base_failed")).select("*", feature_vector), docs
    )
    min_rows = when(col("cohort") == GLOBAL_COHORT, 1).otherwise(rules.min_cohort)
    points = _with_global_cohort(points, rules.min_cohort)
    estimates = fit_estimates(points, list(FEATURES.values()), rules.support, min_rows)

    def select_fitted_cohorts(join_key: str, level: str) -> DataFrame:
        return estimates.select(
            col("cohort").alias(join_key), col("cohort").alias(level)
        )

    cohort_level = first_match(
        {level: isnotnull(level) for level in ("source", "language")}, "corpus"
    )
    max_distance = chi_square_quantile(1 - rules.false_alarm, len(FEATURES)) ** 0.5
    return (
        doc_stats.select("*", feature_vector)
        .join(select_fitted_cohorts("own_cohort", "source"), "own_cohort", "left")
        .join(select_fitted_cohorts("wider_cohort", "language"), "wider_cohort", "left")
        .withColumn("cohort", coalesce("source", "language", lit(GLOBAL_COHORT)))
        .join(estimates, "cohort", "left")
        .select(
            *doc_stats.columns,
            sqrt(squared_distance(len(FEATURES))).alias("distance"),
            when(~col("base_failed"), cohort_level).alias("judged_by"),
            when(~col("base_failed"), col("converged")).alias("converged"),
        )
        .withColumn(
            "kept", ~col("base_failed") & (zeroifnull("distance") <= max_distance)
        )
        .drop("wider_cohort", "bands")
    )


@staged
def _points(passed: DataFrame, docs: DataFrame) -> DataFrame:
    """Return the feature ``vector`` of each text per ``cohort``, without exact or near duplicates.

    Duplicates cluster more tightly than distinct documents. If counted individually, a large
    group of them would dominate the estimate and make all other documents outliers.
    """
    cohort = posexplode(array("own_cohort", "wider_cohort")).alias("width", "cohort")
    members = stage(
        passed.select(cohort, "text_hash", "n_words", "bands", "vector").distinct()
    )
    deduplicated = members.join(
        near_copies(members, docs), ["cohort", "text_hash"], "left_anti"
    )
    return deduplicated.select("cohort", "vector", "width", "text_hash")


def _with_global_cohort(points: DataFrame, min_cohort_size: int) -> DataFrame:
    """Add a corpus-wide fallback cohort if any language cohort is too small."""
    language_points = points.filter(col("width") == 1)
    if (
        language_points.groupBy("cohort")
        .count()
        .filter(col("count") < min_cohort_size)
        .isEmpty()
    ):
        return points
    global_points = stage(language_points.select("text_hash", "vector").distinct())
    return union_feeds(points, global_points.withColumn("cohort", lit(GLOBAL_COHORT)))


def _cohort_key(*columns: str) -> Column:
    return to_json(array(*(col(name).cast("string") for name in columns)))
