"""Tests for text statistics, robust covariance estimation, and quality filtering."""

import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql.functions import array, col, floor, greatest, lit, xxhash64

from rootzone.llm import bloom, quality, robust_covariance
from rootzone.llm import copies as copy_search
from rootzone.llm.quality import drop_low_quality, evaluate_quality
from tests.llm import brute_force, made_up
from tests.llm.brute_force import collect_multiset

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
BASE_STAT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_base_statistics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "a ", "b\n", "\n", " \n", "#<é>\r\n", "🌳\t"]
    texts = ["".join(rng.choices(fragments, k=length)) for length in range(120)]
    repeated_words = [f"r{n}" for n in range(15)]
    unique_words = [f"w{n}" for n in range(70)]
    texts += [
        " ".join(repeated_words + unique_words[:n] + repeated_words) for n in (69, 70)
    ]
    texts += [" ".join(unique_words[:n]) for n in (19, 20)] + ["a " * 8, "a " * 9]
    texts.append(made_up.random_text(rng, 100_000) + " ".join(repeated_words * 2))
    rows = [*enumerate(texts), *made_up.make_edge_case_rows(2000, texts[-3])]
    docs = made_up.documents(spark, rows).withColumns(
        {"lang": lit(None), "source": lit("s")}
    )
    quality_df = evaluate_quality(made_up.with_clashing_columns(docs))
    expected = Counter(
        (doc_id, *brute_force.base_statistics(text)) for doc_id, text in rows
    )
    assert collect_multiset(quality_df, "doc_id", *BASE_STAT_COLUMNS) == expected
    assert quality_df.filter("base_failed AND kept OR kept IS NULL").isEmpty()


def test_documents_are_evaluated_within_their_cohort(table):
    rng = random.Random(1)

    def make_text() -> str:
        return made_up.random_text(rng, rng.choice([25, 100, 400, 3000]))

    def make_markup() -> str:
        return make_text().replace(" ", " | ")

    good = [(make_text(), "en", "web") for _ in range(80)]
    good += [(make_markup(), "en", "tables") for _ in range(30)]
    good += [(make_text(), "en", None) for _ in range(120)]
    good += [(make_text() + "50% & more", "en", "web"), (make_text(), "en", "rare")]
    good += [(make_text(), "rare", "web")]
    bad = [(make_markup(), "en", "web") for _ in range(15)] + [
        (make_markup(), "en", "rare")
    ]
    bad += [
        (" ".join(str(rng.random()) for _ in range(99)), "en", None),
        (None, "en", "web"),
    ]
    bad += [(make_markup(), "rare", "web")]
    rows = [(doc_id, *row) for doc_id, row in enumerate(good + bad)]
    cross_source_duplicate = (*rows[80][:3], "web")
    docs = made_up.with_clashing_columns(
        table(DOCUMENT_SCHEMA, *rows, cross_source_duplicate)
    )
    filtered_df = drop_low_quality(docs)
    assert collect_multiset(filtered_df, "doc_id", "source") == Counter(
        (r[0], r[3]) for r in rows[: len(good)]
    )
    made_up.assert_conflicting_columns_preserved(filtered_df)


def test_heavy_duplication_does_not_bias_source_baseline(table):
    rng = random.Random(3)
    page = made_up.words(rng, 200)
    corrupted_page = [f"{word}###" for word in page]
    scenarios = product((page, corrupted_page), (50, 400), (0, 3))
    good, bad = [], []
    for lang, (original, n_copies, n_edits) in enumerate(scenarios):
        good += [(made_up.random_text(rng, 200), str(lang), "web") for _ in range(100)]
        duplicates = [
            " ".join(made_up.replace_random_words(rng, original, n_edits))
            for _ in range(n_copies)
        ]
        (bad if original is corrupted_page else good).extend(
            (text, str(lang), "web") for text in duplicates
        )
    docs = table(
        DOCUMENT_SCHEMA, *((doc_id, *row) for doc_id, row in enumerate(good + bad))
    )
    assert sorted(row.doc_id for row in drop_low_quality(docs).collect()) == [
        *range(len(good))
    ]


def test_fit_includes_documents_with_shared_footer_but_excludes_duplicates(
    table, monkeypatch
):
    # The pages, footers and corrupted texts are synthetic.
    rng = random.Random(4)
    footer_lengths = range(60, 151, 3)
    good, bad, cohort_sizes = [], [], []
    for length in footer_lengths:
        footer, cohort = made_up.words(rng, length), (str(length), "web")
        pages = [made_up.words(rng, rng.randint(30, 120)) + footer for _ in range(80)]
        pages += [
            made_up.replace_random_words(rng, pages[0], n_edits)
            for n_edits in (0, 1) * 5
        ]
        good += [(" ".join(page), *cohort) for page in pages]
        bad += [("### ".join(made_up.words(rng, 100)), *cohort) for _ in range(15)]

    def fit_and_record_sizes(points, *args):
        cohort_sizes.extend(collect_multiset(points, "cohort").values())
        return robust_covariance.fit_estimates(points, *args)

    monkeypatch.setattr(quality, "fit_estimates", fit_and_record_sizes)
    docs = table(
        DOCUMENT_SCHEMA, *((doc_id, *row) for doc_id, row in enumerate(good + bad))
    )
    kept_counts = Counter(
        row.doc_id < len(good) for row in drop_low_quality(docs).collect()
    )
    assert (
        kept_counts[True],
        kept_counts[False],
        min(cohort_sizes),
        max(cohort_sizes),
    ) == (len(good), 0, 95, 95)


def test_drops_pages_with_mostly_duplicate_lines_but_allows_one_third(table):
    rng = random.Random(5)

    def make_page(n_boilerplate: int) -> str:
        # The boilerplate lines are synthetic.
        lines = [" ".join(made_up.words(rng, 40)) for _ in range(10)]
        return "\n".join(lines + ["Read more"] * n_boilerplate)

    pages = [
        make_page(n_boilerplate) for n_boilerplate in [0] * 200 + [6] * 10 + [50] * 20
    ]
    docs = table(
        DOCUMENT_SCHEMA,
        *((doc_id, text, "en", "web") for doc_id, text in enumerate(pages)),
    )
    results = evaluate_quality(docs).sort("doc_id").collect()
    assert not any(row.base_failed for row in results)
    assert [
        sum(row.kept for row in rows) for rows in (results[:210], results[210:])
    ] == [210, 0]


def test_rejects_corrupted_text_below_and_at_min_cohort_size(table):
    # The corrupted texts are synthetic.
    rng, rows = random.Random(6), []
    for lang, size in (("de", 29), ("fr", 30)):
        rows += [(made_up.random_text(rng, 200), lang, "web") for _ in range(size - 1)]
        rows.append(("### ".join(made_up.words(rng, 100)), lang, "web"))
    docs = table(DOCUMENT_SCHEMA, *((doc_id, *row) for doc_id, row in enumerate(rows)))
    expected_small = {("corpus", True, True): 28, ("corpus", True, False): 1}
    expected_large = {("source", True, True): 29, ("source", True, False): 1}
    assert (
        collect_multiset(evaluate_quality(docs), "judged_by", "converged", "kept")
        == expected_small | expected_large
    )
    assert (
        collect_multiset(
            evaluate_quality(docs.filter("lang = 'de'")),
            "judged_by",
            "converged",
            "kept",
        )
        == expected_small
    )


def test_finds_near_duplicates_with_saturated_bloom_filter_and_salting(
    table, monkeypatch
):
    rng = random.Random(7)
    page = made_up.words(rng, 200)
    texts = [made_up.replace_random_words(rng, page, 1) for _ in range(90)]
    texts += [made_up.words(rng, 200) for _ in range(40)]
    docs = table("doc_id long, text string", *enumerate(map(" ".join, texts)))
    members = docs.select(
        lit("all").alias("cohort"),
        xxhash64("text").alias("text_hash"),
        lit(200).alias("n_words"),
        array(greatest(floor(col("doc_id") / 2), lit(44))).alias("bands"),
    )
    monkeypatch.setattr(bloom, "MOST_WORDS", 1)
    monkeypatch.setattr(copy_search, "NOMINEES_PER_SALT", 10)
    assert copy_search.near_copies(members.limit(110), docs).count() == 89


def test_estimate_matches_brute_force_minimum_covariance_determinant(table, caplog):
    rng, min_std = np.random.default_rng(1), 0.5
    samples = np.vstack([rng.normal(0, [1, 2], (12, 2)), rng.normal(12, 3, (4, 2))])
    points = table(
        "cohort string, vector array<double>", *(("all", p.tolist()) for p in samples)
    )
    # Fraction of the variance retained by the central 75% of a bivariate normal distribution.
    variance_ratio = 1 - np.log(4) / 3

    def compute_covariance(subset: tuple) -> np.ndarray:
        return np.cov(
            samples[list(subset)].T, bias=True
        ) / variance_ratio + min_std**2 * np.eye(2)

    best_subset = min(
        combinations(range(16), 12),
        key=lambda subset: np.linalg.det(compute_covariance(subset)),
    )
    centered = samples - samples[list(best_subset)].mean(axis=0)
    expected = np.einsum(
        "ni,ij,nj->n",
        centered,
        np.linalg.inv(compute_covariance(best_subset)),
        centered,
    )
    estimates = robust_covariance.fit_estimates(points, [min_std] * 2, min_rows=1)
    actual = (
        points.join(estimates, "cohort")
        .select(robust_covariance.squared_distance(2))
        .collect()
    )
    np.testing.assert_allclose(
        sorted(row[0] for row in actual), sorted(expected), rtol=1e-5
    )
    assert estimates.first().converged and "still improving" not in caplog.text
    one_step_estimates = robust_covariance.fit_estimates(
        points, [min_std] * 2, min_rows=1, max_steps=1
    )
    assert not one_step_estimates.first().converged and "still improving" in caplog.text


@pytest.mark.parametrize("copies", [0, 1, 50])
def test_handles_empty_and_zero_variance_input(table, copies):
    row = (1, made_up.random_text(random.Random(2), 50), "en", "web")
    quality_df = evaluate_quality(table(DOCUMENT_SCHEMA, *[row] * copies))
    assert [result.kept for result in quality_df.collect()] == [True] * copies


def test_estimate_is_robust_to_20_percent_outliers(table):
    rng = np.random.default_rng(0)
    true_cov = np.array([[1, 0.8, 0], [0.8, 1, 0.2], [0, 0.2, 4]])
    outliers = rng.normal(9, 1, (1000, 3))
    contaminated = np.vstack(
        [rng.multivariate_normal([5, -3, 0], true_cov, 4000), outliers]
    )
    clean = rng.multivariate_normal([0, 0, 0], true_cov, 5000)
    rows = [
        (cohort, p.tolist())
        for cohort, samples in (("mixed", contaminated), ("pure", clean))
        for p in samples
    ]
    points = table(
        "cohort string, vector array<double>", *rows, ("lonely", [0.0, 0.0, 0.0])
    )
    estimates = {
        r.cohort: r
        for r in robust_covariance.fit_estimates(points, [1e-4] * 3).collect()
    }
    assert estimates.keys() == {"mixed", "pure"}
    covariance = np.linalg.inv(np.reshape(estimates["pure"].precision, (3, 3)))
    np.testing.assert_allclose(covariance, true_cov, rtol=0.1, atol=0.15)

    center = estimates["mixed"].center
    precision = np.reshape(estimates["mixed"].precision, (3, 3))
    np.testing.assert_allclose(center, [5, -3, 0], atol=0.1)
    assert estimates["mixed"].log_det == pytest.approx(-np.linalg.slogdet(precision)[1])
    distances = np.einsum(
        "ni,ij,nj->n", contaminated - center, precision, contaminated - center
    )
    nearest_indices = np.argsort(distances)[:3750]
    assert nearest_indices.max() < 4000
    np.testing.assert_allclose(
        contaminated[nearest_indices].mean(axis=0), center, atol=0.01
    )


@pytest.mark.parametrize(
    ("share", "degrees", "value"), [(0.95, 1, 3.8415), (0.999, 6, 22.4577)]
)
def test_chi_square_quantiles_match_reference_values(share, degrees, value):
    assert robust_covariance.chi_square_quantile(share, degrees) == pytest.approx(
        value, abs=1e-4
    )
