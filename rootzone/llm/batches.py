"""Utilities for splitting a task's Arrow record batches into size-bounded chunks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2**20
ROW_OVERHEAD = 16


def split_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Return consecutive slices totalling about ``target_size`` each. Items are never split."""
    chunk_ids = np.cumsum(sizes, dtype=np.int64) // target_size
    return [
        slice(*bounds)
        for bounds in pairwise([*find_run_starts(chunk_ids).tolist(), len(chunk_ids)])
    ]


def split_text_ranges(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return row slices of about ``target_bytes`` each. Individual texts are never split."""
    return split_by_size(
        pc.binary_length(texts).to_numpy() + ROW_OVERHEAD, target_bytes
    )


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``target_bytes`` in its ``text`` column."""
    for batch in batches:
        for row_slice in split_text_ranges(batch["text"], target_bytes):
            yield batch[row_slice]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch like :func:`rebatch_by_text_size`, keeping rows with the same key in one batch.

    The input must be sorted by ``key``.
    """
    pending: list[pa.RecordBatch] = []
    for batch in rebatch_by_text_size(batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[-1][key][0].as_py() != keys[-1]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand (start, length) ranges into one concatenated array of indices."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the raw bytes of ``values`` into an Arrow binary array, delimited by ``offsets``."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary(
    column: pa.Array, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into values and offsets; the inverse of :func:`pack_binary`."""
    column = column.cast(pa.binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(column) + 1, 4 * column.offset
    ).astype(np.int64)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize
