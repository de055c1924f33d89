"""Test corpus queries on the sample tables against SQL or brute-force references."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from rootzone.llm import bpe, plain_sql, queries, staging
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.brute_force import collect_multiset, digest
from tests.llm.test_bpe import expected_token_ids

pytestmark = pytest.mark.whole_job


@pytest.fixture(scope="module")
def sample(sample_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "benchmark", "labels"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        yield connection


@pytest.fixture(scope="module")
def rows(sample):
    return sample.sql("SELECT doc_id, text FROM documents").fetchall()


@pytest.mark.parametrize("name", plain_sql.load_statements())
def test_query_matches_reference_sql(spark, sample, sample_dir, name):
    expected = pa.table(sample.sql(plain_sql.load_statements()[name]))
    assert_same_rows(getattr(queries, name)(spark, sample_dir), expected)


def test_texts_without_repeats(spark, sample_dir, rows):
    results = queries.texts_without_repeats(spark, sample_dir).collect()
    actual = Counter(
        (*row[:3], tuple(brute_force.split_words(row.text))) for row in results
    )
    assert actual == brute_force.remove_repeated_spans(rows, 50)


def test_benchmark_contamination(spark, sample, sample_dir, rows):
    items = sample.sql("SELECT item_id, text FROM benchmark").fetchall()
    assert collect_multiset(
        queries.benchmark_contamination(spark, sample_dir).drop("n_near")
    ) == Counter(
        (doc_id, n_words, n_hit, len(ids), digest(",".join(ids)), n_hit > 0)
        for doc_id, n_words, n_hit, ids in brute_force.contamination(rows, items)
    )


def test_phrase_removals(spark, sample_dir, rows):
    assert collect_multiset(queries.phrase_removals(spark, sample_dir)) == Counter(
        (*counts, digest(" ".join(kept_words)))
        for *counts, kept_words in brute_force.remove_repeated_spans(rows, 50)
    )


def test_near_duplicate_components(spark, sample_dir, rows):
    assert collect_multiset(
        queries.near_duplicate_components(spark, sample_dir)
    ) == brute_force.connected_components(rows)


def test_exact_duplicate_groups(spark, sample_dir, rows):
    assert collect_multiset(
        queries.exact_duplicate_groups(spark, sample_dir)
    ) == brute_force.exact_duplicate_groups(rows)


def test_benchmark_rankings(spark, sample, sample_dir, rows):
    items = sample.sql("SELECT item_id, text FROM benchmark").fetchall()
    assert collect_multiset(
        queries.benchmark_rankings(spark, sample_dir)
    ) == brute_force.bm25_top_k(rows, items)


def test_url_filter_results(spark, sample, sample_dir):
    pages = sample.sql("SELECT page_id, url FROM pages").fetchall()
    assert collect_multiset(queries.url_filter_results(spark, sample_dir)) == Counter(
        (page_id, *brute_force.classify_url(url, queries.URL_RULES))
        for page_id, url in pages
    )


def test_token_round_trip(spark, sample_dir, rows):
    expected = dict(expected_token_ids(rows, bpe.load_vocabulary(spark)).keys())
    packed = {
        doc_id: np.array(ids, "<u4").tobytes() for doc_id, ids in expected.items()
    }
    assert collect_multiset(queries.token_round_trip(spark, sample_dir)) == Counter(
        (
            doc_id,
            len(expected[doc_id]),
            hashlib.sha256(packed[doc_id]).hexdigest(),
            digest(text),
        )
        for doc_id, text in rows
    )


def test_document_shards(spark, sample_dir, rows):
    results = queries.document_shards(spark, sample_dir).collect()
    shards = defaultdict(list)
    assert Counter((*row[:4], row.grown_shard) for row in results) == Counter(
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in rows
    )
    for row in results:
        shards[row.shard].append(row)
    assert sorted(shards) == list(range(16))
    assert len({(row.text_crc32, row.shard) for row in results}) == len(
        {text for _, text in rows}
    )
    for shard_rows in shards.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert 16 * sum(row.size for row in shard_rows) == pytest.approx(
            sum(r.size for r in results), 0.01
        )


def test_chat_digests(spark, sample_dir):
    turns = queries.read_table(spark, sample_dir, "conversations")
    conversations = defaultdict(list)
    for row in turns.sort("turn").collect():
        conversations[row.conv_id].append((row.role, row.text))

    def build_expected_row(conv_id: int, messages: list[tuple[str, str]]) -> tuple:
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        n_chars = len(transcript) + len(messages) * len("<|im_start|><|im_end|>")
        return (
            conv_id,
            len(messages),
            digest(transcript),
            len(loss_text),
            digest(loss_text),
            n_chars,
            0,
        )

    assert collect_multiset(queries.chat_digests(turns)) == Counter(
        build_expected_row(*item) for item in conversations.items()
    )


def test_quality_filter_agrees_with_held_out_labels(spark, sample, sample_dir, rows):
    labels = dict(sample.sql("SELECT doc_id, quality FROM labels").fetchall())
    results = queries.quality_filter_results(spark, sample_dir).collect()
    assert Counter(row[:7] for row in results) == Counter(
        (doc_id, *brute_force.base_statistics(text)) for doc_id, text in rows
    )
    # The threshold is the square root of the chi-square critical value for six features at p=1e-5.
    assert all(
        row.kept == (not row.base_failed and row.distance <= 5.7539) for row in results
    )
    passed_base = [row for row in results if not row.base_failed]
    good_kept, bad_kept = (
        [r.kept for r in passed_base if labels.get(r.doc_id) == label]
        for label in (1, 0)
    )
    assert sum(good_kept) >= 0.99 * len(good_kept) and sum(bad_kept) <= 0.1 * len(
        bad_kept
    )


def test_shards_quality_and_chat_run_no_python_on_executors(
    spark, sample_dir, monkeypatch
):
    frames, materialize = [], staging.materialize
    monkeypatch.setattr(
        staging, "materialize", lambda df: frames.append(df) or materialize(df)
    )
    frames += [
        queries.document_shards(spark, sample_dir),
        queries.quality_filter_results(spark, sample_dir),
        queries.chat_digests(queries.read_table(spark, sample_dir, "conversations")),
    ]
    for frame in frames:
        plan = frame._jdf.queryExecution().executedPlan().toString()
        assert not re.search(
            "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plan
        )
