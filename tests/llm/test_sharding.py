"""Tests for splitting documents into shards balanced by byte size."""

import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import xxhash64

from rootzone.llm import sharding
from rootzone.llm.sharding import shard_documents, write_shards
from tests.llm import made_up
from tests.llm.brute_force import collect_multiset


def make_skewed_rows() -> list[tuple]:
    rng = random.Random(0)
    rows = [(n, f"{n % 2500} é" * int(rng.lognormvariate(2, 1))) for n in range(3000)]
    return rows + made_up.make_edge_case_rows(5000, "shared")


def assert_valid_sharding(sharded_df, rows: list[tuple], n_shards: int) -> None:
    """Assert each row is assigned once, slots are contiguous, and sizes are within tolerance."""
    results = sharded_df.collect()
    assert Counter((row.doc_id, row.text) for row in results) == Counter(rows)
    sizes = [len((row.text or "").encode()) + 1 for row in results]
    target_size = sum(sizes) / n_shards
    assert {row.shard for row in results} <= set(range(n_shards))
    for shard in range(n_shards):
        slot_sizes = [
            (row.slot, size) for row, size in zip(results, sizes) if row.shard == shard
        ]
        assert sorted(slot for slot, _ in slot_sizes) == list(range(len(slot_sizes)))
        assert abs(sum(size for _, size in slot_sizes) - target_size) <= max(
            [0.01 * target_size, *sizes]
        )


def test_shards_are_balanced_and_independent_of_input_order(spark, strained):
    rows = make_skewed_rows()
    sharded_df = shard_documents(made_up.documents(spark, rows), 4)
    assert_valid_sharding(sharded_df, rows, 4)
    assert collect_multiset(sharded_df) == collect_multiset(
        shard_documents(made_up.documents(strained, rows[::-1], 7), 4)
    )


def test_splits_oversized_ranges_caused_by_undersampling(spark, monkeypatch):
    monkeypatch.setattr(sharding, "DRAWS_PER_RANGE", 1)
    rows = [(doc_id, f"text {doc_id}") for doc_id in range(20_000)]
    assert_valid_sharding(shard_documents(made_up.documents(spark, rows), 2), rows, 2)


def test_splits_large_duplicate_groups_and_colocates_small_ones(spark):
    rows = [(n, f"light {n % 1000}") for n in range(3000)]
    rows += [(n, "many ids") for n in range(3000, 6000)] + [(7, "only one id")] * 3000
    sharded_df = shard_documents(made_up.documents(spark, rows), 16)
    assert_valid_sharding(sharded_df, rows, 16)
    shards_by_text = defaultdict(set)
    for text, shard in collect_multiset(sharded_df, "text", "shard"):
        shards_by_text[text].add(shard)
    assert {text for text, shards in shards_by_text.items() if len(shards) > 1} == {
        "many ids",
        "only one id",
    }
    assert collect_multiset(sharded_df.filter("divided"), "text") == {
        ("many ids",): 3000,
        ("only one id",): 3000,
    }


@pytest.mark.parametrize("n_singles", [0, 4000])
def test_groups_filling_large_fraction_of_shard_are_not_split(spark, n_singles):
    rows = [(n, f"copy {n % 40:04}") for n in range(40 * 51)]
    rows += [(-n, f"lone {n:04}") for n in range(n_singles)]
    sharded_df = shard_documents(made_up.documents(spark, rows), 16)
    assert len(collect_multiset(sharded_df, "text", "shard")) == 40 + n_singles
    assert sharded_df.filter("divided").isEmpty()
    if n_singles:
        assert_valid_sharding(sharded_df, rows, 16)


@pytest.mark.parametrize(
    ("groups", "n_singles", "n_divided"),
    [([505], 495, 0), ([506], 494, 1), ([300] * 3, 0, 1)],
)
def test_group_is_split_only_if_no_shard_has_capacity(
    spark, groups, n_singles, n_divided
):
    texts = [
        f"copy {group:04}" for group, size in enumerate(groups) for _ in range(size)
    ]
    rows = list(enumerate(texts + [f"lone {n:04}" for n in range(n_singles)]))
    sharded_df = shard_documents(made_up.documents(spark, rows), 2)
    assert_valid_sharding(sharded_df, rows, 2)
    assert (
        len(collect_multiset(sharded_df, "text", "shard"))
        == len(groups) + n_singles + n_divided
    )
    assert len(collect_multiset(sharded_df.filter("divided"), "text")) == n_divided


def test_small_groups_are_range_partitioned_by_hash_into_balanced_shards(spark):
    docs = made_up.documents(spark, [(n, f"text {n % 3000:04}") for n in range(6000)])
    results = shard_documents(docs.withColumn("hash", xxhash64("text")), 3).collect()
    sorted_by_hash = sorted(results, key=lambda row: (row.hash, row.doc_id))
    assert sorted_by_hash == sorted(results, key=lambda row: (row.shard, row.slot))
    assert (
        sum(row.shard != index // 2000 for index, row in enumerate(sorted_by_hash))
        <= 20
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, "a"), (1, "a"), (2, "b" * 10**6)]]
)
def test_fewer_rows_than_shards(spark, rows):
    assert_valid_sharding(shard_documents(made_up.documents(spark, rows), 16), rows, 16)


def test_write_shards_preserves_slot_order_and_columns(spark, tmp_path):
    docs = made_up.with_clashing_columns(made_up.documents(spark, make_skewed_rows()))
    write_shards(shard_documents(docs, 3), f"{tmp_path}/shards")
    made_up.assert_conflicting_columns_preserved(
        spark.read.parquet(f"{tmp_path}/shards")
    )
    for shard in range(3):
        part_files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        slots = [
            slot
            for path in part_files
            for slot in pq.read_table(path)["slot"].to_pylist()
        ]
        assert slots and slots == list(range(len(slots)))
