"""Tests for fixed-length examples for sequence models."""

from datetime import datetime, timedelta

import pytest

from rootzone.errors import RecipeError, StorageError
from rootzone.plans.examples import StoredExamples, build_look_back_examples
from rootzone.sources.datasets import Dataset, StoredDataset
from tests.compare import collect_sorted_rows

HOUR = timedelta(hours=1)
KEY_SCHEMA = (
    "split string, composite_group_id long, time_idx long, datetime timestamp_ntz"
)
ROW_SCHEMA = f"{KEY_SCHEMA}, x double, y double"


def at(hour: int) -> datetime:
    return datetime(2010, 7, 1, hour)


def test_look_back_spans_splits_preserves_gaps_and_excludes_future_rows(
    spark, table, tmp_path
):
    eval_rows = [(0, 2, at(3), 3.0), (0, 3, at(3), 3.5), (0, 4, at(4), 4.0)]
    rows = [("train", 0, 0, at(0), 0.0, None), ("train", 0, 1, at(2), None, None)]
    rows += [("train", 1, 0, at(1), 9.0, -0.5)]
    rows += [
        ("val", *row, label)
        for row, label in zip(eval_rows, (None, -1.0, None), strict=True)
    ]
    rows += [
        ("test", *row, label)
        for row, label in zip(eval_rows, (None, None, -2.0), strict=True)
    ]
    dataset = StoredDataset(spark, f"{tmp_path}/in")
    examples = StoredExamples(spark, f"{tmp_path}/out")
    before_start = at(0) - HOUR
    with pytest.raises(StorageError, match="not written to its end"):
        examples.write(dataset, ["x"], 2 * HOUR, HOUR)
    dataset.write(
        Dataset(table(ROW_SCHEMA, *rows), table("n int"), table("n int")), target="y"
    )
    for _ in range(2):
        examples.write(dataset, ["x"], 2 * HOUR, HOUR)

    assert collect_sorted_rows(
        examples.examples(), "split", "time_idx", "label", "steps"
    ) == [
        (
            "test",
            4,
            -2,
            [(2, at(2), True, None), (1, at(3), True, 3), (0, at(4), True, 4)],
        ),
        (
            "train",
            0,
            -0.5,
            [
                (2, before_start, False, None),
                (1, at(0), False, None),
                (0, at(1), True, 9),
            ],
        ),
        (
            "val",
            3,
            -1,
            [(2, at(1), False, None), (1, at(2), True, None), (0, at(3), True, 3.5)],
        ),
    ]
    assert [examples.counts()[f"{s}_incomplete"] for s in ("train", "val", "test")] == [
        1,
        1,
        0,
    ]
    assert examples.obsolete_folders() == []


@pytest.mark.parametrize(
    ("features", "window", "message"),
    [
        (["y"], HOUR, "cannot be one"),
        (["z"], HOUR, "no columns"),
        (["x"], 1.5 * HOUR, "whole"),
    ],
)
def test_rejects_invalid_parameters(table, features, window, message):
    with pytest.raises(RecipeError, match=message):
        build_look_back_examples(
            table(ROW_SCHEMA), "datetime", "y", features, window, HOUR
        )
