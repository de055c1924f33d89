"""End-to-end and per-stage tests for the pipeline from raw documents to token IDs."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from rootzone.llm import bpe
from rootzone.workspace import literal_table, materialize
from tests.llm import made_up
from tests.llm.brute_force import collect_multiset

pytestmark = pytest.mark.whole_job

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_rng = random.Random(0)
CLEAN_DOCUMENTS = {doc_id: made_up.random_text(_rng, 200) for doc_id in range(60)}
QUESTION = made_up.random_text(_rng, 12)
OWN_WORDS = made_up.random_text(_rng, 150)
DIRTY_DOCUMENTS = {
    100: "far too short",
    101: made_up.random_text(_rng, 200).replace(" ", "### "),
    102: CLEAN_DOCUMENTS[1],
    103: " ".join(made_up.replace_random_words(_rng, CLEAN_DOCUMENTS[2].split(), 2)),
    104: OWN_WORDS + " ".join(CLEAN_DOCUMENTS[3].split()[50:110]),
    105: made_up.random_text(_rng, 100) + QUESTION,
    106: " ".join(CLEAN_DOCUMENTS[4].split()[:80]),
}


def documents(spark, rows):
    doc_rows = [
        (doc_id, text, "en", None, text and len(text) or None) for doc_id, text in rows
    ]
    return literal_table(spark, doc_rows, DOCUMENT_SCHEMA)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("corpus")
    documents(spark, (CLEAN_DOCUMENTS | DIRTY_DOCUMENTS).items()).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    benchmark_df = literal_table(spark, [(0, QUESTION)], "item_id long, text string")
    benchmark_df.write.parquet(f"{output_dir}/benchmark.parquet")
    return str(output_dir)


def test_removes_dirty_content_and_preserves_clean_documents(spark, data_dir):
    result_df = corpus_pipeline.run(spark, data_dir)
    rows = bpe.decode(result_df, bpe.load_vocabulary(spark)).collect()
    assert sorted((row.doc_id, row.text) for row in rows) == [
        *CLEAN_DOCUMENTS.items(),
        (104, OWN_WORDS),
    ]
    for row in rows:
        assert (row.n_chars, row.n_tokens) == (len(row.text), len(row.token_ids))
        assert row.lossless and row.decoded == row.text.encode()


LONG_DOCUMENT_ROW = (5000, made_up.random_text(_rng, 60_000))
EDGE_CASE_ROWS = [
    *made_up.make_edge_case_rows(1, CLEAN_DOCUMENTS[0]),
    LONG_DOCUMENT_ROW,
]
SECOND_ID = 2 + len(made_up.EDGE_CASE_TEXTS)


def edge_case_rows_except(*ids: int | None) -> list[tuple]:
    """Return the edge-case rows, excluding those with an ID in ``ids`` and non-null text."""
    return [row for row in EDGE_CASE_ROWS if row[0] not in ids or row[1] is None]


# IDs 11 and 12 repeat the same word. The first three texts have no words, so aren't deduplicated.
EXPECTED_RETAINED_ROWS = {
    "quality_rules": [(1, CLEAN_DOCUMENTS[0]), (None, CLEAN_DOCUMENTS[0])] * 2
    + [LONG_DOCUMENT_ROW],
    "minhash_near_dedup": set(
        edge_case_rows_except(None, 12, *range(SECOND_ID + 3, SECOND_ID + 11))
    ),
    "suffix_array_dedup": edge_case_rows_except(
        None, 12, SECOND_ID + 9, SECOND_ID + 10
    ),
    "benchmark_decontamination": EDGE_CASE_ROWS,
    "byte_level_bpe": EDGE_CASE_ROWS,
}


@pytest.mark.parametrize(("name", "apply_stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, data_dir, name, apply_stage):
    docs_df = made_up.with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    result_df = materialize(apply_stage(spark, docs_df, data_dir))
    made_up.assert_conflicting_columns_preserved(result_df)
    is_last = name == corpus_pipeline.STAGES[-1][0]
    assert (
        result_df.dtypes[: len(docs_df.columns)] if is_last else result_df.dtypes
    ) == docs_df.dtypes
    assert collect_multiset(result_df, "doc_id", "text") == Counter(
        EXPECTED_RETAINED_ROWS[name]
    )
    assert not is_last or result_df.filter("NOT lossless").isEmpty()
    assert apply_stage(spark, docs_df.limit(0), data_dir).collect() == []
