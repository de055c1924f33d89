"""Tests for staging directory cleanup and recovery from executor loss."""

import pytest

from rootzone import workspace
from rootzone.llm import suffix_array
from rootzone.llm.sharding import shard_documents
from rootzone.llm.staging import SHUFFLE_CLEANUP_SETTING
from rootzone.workspace import staging_scope
from tests import test_lost_executors
from tests.llm import brute_force, made_up, test_repeats, test_sharding

losses = test_lost_executors.losses


def test_operator_cleans_up_intermediate_data_and_restores_session_config(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(workspace, "shared_root", lambda _: str(tmp_path))
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    with staging_scope():
        spans = suffix_array.repeated_spans(
            made_up.documents(spark, [(1, "a b"), (2, "a b")]), 2
        )
        assert spans.count() == len(list(tmp_path.iterdir())) == 1
    assert not list(tmp_path.iterdir())
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == original_setting


@pytest.mark.whole_job
def test_recovers_from_lost_shuffle_output(spark, losses):
    rows = (
        test_repeats.make_overlapping_documents(4, 40)
        + [(7, "one row, many times")] * 100
    )
    docs = made_up.documents(spark, rows)
    deduped_df = suffix_array.remove_repeats(docs)
    assert test_repeats.outcome(deduped_df) == brute_force.remove_repeated_spans(
        rows, 50
    )
    test_sharding.assert_valid_sharding(shard_documents(docs, 4), rows, 4)
    assert losses
