"""Exact deduplication of whitespace-normalized documents using Patricia tries.

Each task first deduplicates its rows locally, so a text is emitted only once per batch. These
*entries* are partitioned by length and content hash, and each partition's task inserts their full
bytes into a trie. Hashes are only used for partitioning: texts are equal if they reach the same
terminal node.

A trie that exceeds its memory limit spills whole subtrees to shared storage, to be processed in
a later pass. The ids of a group's members are never shuffled with its text.
"""

import math
from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sqrt,
    xxhash64,
)

from rootzone.llm.batches import (
    SLICE_BYTES,
    pack_binary,
    rebatch_by_text_size,
    unpack_binary,
)
from rootzone.llm.corpus import (
    DOC_KEY_COLUMNS,
    document_key,
    select_kept_documents,
    text_bytes,
)
from rootzone.llm.patricia import NODE_BYTES, PART_BYTES, Owner, PatriciaTrie
from rootzone.llm.staging import MIN_ROWS_PER_TASK, stage, staged
from rootzone.llm.words import CASE_SENSITIVE_TABLE, SPACE
from rootzone.operators.skew import join_group_totals, get_shuffle_partitions
from rootzone.workspace import compute_aggregates

TRIE_BYTES = 2**27
COMBINE_BYTES = 2**24

_FINGERPRINT_COLUMNS = ["length", "hash"]
_MEMBER_COLUMNS = ["doc_id", *DOC_KEY_COLUMNS]
_RESULT_COLUMNS = ["least_id", "n_rows", "text_sha256"]
_GROUP_SCHEMA_TEMPLATE = (
    "text binary, text_sha256 string, least_id long, n_rows long, parts array<{}>"
)
_GROUP_FIELDS = pa.struct(
    {
        "text": pa.binary(),
        "text_sha256": pa.string(),
        "least_id": pa.int64(),
        "n_rows": pa.int64(),
        "parts": pa.list_(pa.int64()),
    }
)


def find_exact_duplicates(docs: DataFrame, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Each run of whitespace is collapsed to one space before texts are compared and hashed. Texts
    are not trimmed, so null and empty texts form one group and whitespace-only texts another.
    ``keep_id`` is the group's minimum id, and rows with that id are kept. Identical rows are each
    counted and get the same result. A row with a null id is kept, with a null ``keep_id``, only if
    every id in its group is null. ``trie_bytes`` limits the trie memory per task and does not
    affect the results.
    """
    return _assign_duplicate_groups(docs, trie_bytes).select(
        "doc_id",
        col("least_id").alias("keep_id"),
        col("n_rows").alias("group_size"),
        _has_min_id().alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """Return one unmodified row of ``docs`` per group found by :func:`find_exact_duplicates`.

    Keeps the row with the minimum id. Only one is kept even if the id or entire row is duplicated.
    """
    members = _assign_duplicate_groups(docs, trie_bytes)
    min_hashes = (
        members.filter(_has_min_id())
        .groupBy("text_sha256")
        .agg(F.min("text_hash").alias("first"))
    )
    is_kept = _has_min_id() & (col("text_hash") == col("first"))
    keep_flags = join_group_totals(members, min_hashes, ["text_sha256"]).select(
        *DOC_KEY_COLUMNS, is_kept.alias("kept")
    )
    return select_kept_documents(docs, stage(keep_flags))


def _has_min_id() -> Column:
    return col("doc_id").eqNullSafe(col("least_id"))


@staged
def _assign_duplicate_groups(docs: DataFrame, trie_bytes: int) -> DataFrame:
    """Return each row's key columns with its group's minimum id, row count and digest.

    A text can be so frequent that even one entry per batch would overload its partition. These
    hot keys, capped at the number of shuffle partitions, are salted and pre-aggregated first.
    """
    if trie_bytes < 1:
        raise ValueError(f"trie_bytes must be positive, not {trie_bytes}")
    texts = docs.select(col("doc_id").cast("long"), *document_key(), text_bytes())
    member_type = texts.select(_MEMBER_COLUMNS).schema.simpleString()
    entries = _materialize_entries(
        texts.mapInArrow(
            _deduplicate_batches, _GROUP_SCHEMA_TEMPLATE.format(member_type)
        )
    )

    duplicate_bytes = (col("count") - 1) * (col("length") + PART_BYTES)
    skewed_keys = (
        entries.groupBy(_FINGERPRINT_COLUMNS)
        .count()
        .filter(duplicate_bytes > trie_bytes / 4)
    )
    hot_keys = stage(
        skewed_keys.orderBy(duplicate_bytes.desc()).limit(
            get_shuffle_partitions(docs.sparkSession)
        )
    )
    results = _settle(
        entries.join(broadcast(hot_keys), _FINGERPRINT_COLUMNS, "left_anti"), trie_bytes
    )
    if not hot_keys.isEmpty():
        salt = pmod(xxhash64("entry"), ceil(sqrt("count")))
        hot_entries = entries.join(broadcast(hot_keys), _FINGERPRINT_COLUMNS)
        results = results.union(_settle(hot_entries, trie_bytes, salt=salt))
    members = entries.select("entry", "parts").join(results, "entry")
    return members.select(inline("parts"), *_RESULT_COLUMNS)


@staged
def _settle(
    entries: DataFrame, trie_bytes: int, passes: int = 0, salt: Column | None = None
) -> DataFrame:
    """Resolve each ``entry`` to its duplicate group, recursing on spilled or partial groups.

    A ``salt`` splits groups across tasks, so a salted pass only aggregates them partially.
    """
    totals = compute_aggregates(
        entries, count=count("*"), size=F.sum(col("length") + NODE_BYTES)
    )
    n_partitions = max(
        min(
            get_shuffle_partitions(entries.sparkSession),
            totals["count"] // MIN_ROWS_PER_TASK + 1,
        ),
        math.ceil(1.25 * (totals["size"] or 0) / trie_bytes),
    )
    has_complete_groups = salt is None

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PatriciaTrie()
        yield from _to_record_batches(
            _insert_with_overflow(batches, trie, trie_bytes), settled=False
        )
        yield from _to_record_batches(trie.items(), settled=has_complete_groups)

    partitioned = entries.repartition(
        n_partitions, *_FINGERPRINT_COLUMNS, lit(passes) if salt is None else salt
    )
    trie_input = partitioned.select("text", "least_id", "n_rows", "entry")
    groups = _materialize_entries(
        trie_input.mapInArrow(merge_partition, _GROUP_SCHEMA_TEMPLATE.format("long"))
    )
    resolved = groups.filter(isnotnull("text_sha256")).select("parts", *_RESULT_COLUMNS)
    if not (pending := groups.filter(isnull("text_sha256"))).isEmpty():
        next_pass_results = pending.select("entry", "parts").join(
            _settle(pending, trie_bytes, passes + 1), "entry"
        )
        resolved = resolved.union(next_pass_results.select(resolved.columns))
    return resolved.select(explode("parts").alias("entry"), *_RESULT_COLUMNS)


def _materialize_entries(groups: DataFrame) -> DataFrame:
    """Add entry ids and fingerprints, and materialize so a retry cannot change an id in use."""
    length = F.length("text").cast("long")
    entry_columns = {
        "entry": monotonically_increasing_id(),
        "length": length,
        "hash": _content_hash(),
    }
    return stage(groups.withColumns(entry_columns))


def _content_hash() -> Column:
    return xxhash64("text")


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the distinct texts of each batch, with the keys of their source rows in ``parts``."""
    for batch in rebatch_by_text_size(batches, COMBINE_BYTES):
        trie = PatriciaTrie()
        doc_ids = batch["doc_id"].to_pylist()
        for row_index, text in enumerate(
            _collapse_whitespace(batch["text"]).to_pylist()
        ):
            trie.add(text, Owner(doc_ids[row_index], 1, [row_index]))
        members = batch.select(_MEMBER_COLUMNS).to_struct_array()
        for groups in _to_record_batches(trie.items(), settled=False):
            row_indices = groups["parts"]
            parts = pa.ListArray.from_arrays(
                row_indices.offsets, members.take(row_indices.values)
            )
            yield groups.drop_columns("parts").append_column("parts", parts)


def _collapse_whitespace(texts: pa.Array) -> pa.Array:
    data, offsets = unpack_binary(texts, "u1")
    data = np.frombuffer(data.tobytes().translate(CASE_SENSITIVE_TABLE), np.uint8)
    is_space = data == SPACE
    extra_spaces = np.setdiff1d(
        np.flatnonzero(is_space[1:] & is_space[:-1]) + 1, offsets
    )
    return pack_binary(
        np.delete(data, extra_spaces), offsets - np.searchsorted(extra_spaces, offsets)
    )


def _insert_with_overflow(
    batches: Iterator[pa.RecordBatch], trie: PatriciaTrie, trie_bytes: int
) -> Iterator[tuple[bytes, Owner]]:
    """Insert entries into ``trie``, yielding those in subtrees spilled at the memory limit."""
    for batch in rebatch_by_text_size(batches):
        for text, min_id, n_rows, entry_id in zip(
            *batch.to_pydict().values(), strict=True
        ):
            if not trie.add(text, group := Owner(min_id, n_rows, [entry_id])):
                yield text, group
            elif trie.weight > trie_bytes:
                yield from trie.spill()


def _to_record_batches(
    items: Iterable[tuple[bytes, Owner]], settled: bool
) -> Iterator[pa.RecordBatch]:
    """Yield batches of groups, with digests if ``settled``, or else texts for the next pass."""
    rows, batch_bytes = [], 0
    for text, group in items:
        content = (None, sha256(text).hexdigest()) if settled else (text, None)
        rows.append((*content, group.least_id, group.n_rows, group.parts))
        if (
            batch_bytes := batch_bytes + len(text) + PART_BYTES * len(group.parts)
        ) > SLICE_BYTES:
            yield pa.RecordBatch.from_struct_array(pa.array(rows, _GROUP_FIELDS))
            rows, batch_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_struct_array(pa.array(rows, _GROUP_FIELDS))
