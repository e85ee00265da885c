"""Utilities for processing Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType

from furrowcast.workers import freeze_imports

SLICE_BYTES = 2 << 20


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and the offsets that delimit each text."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a data buffer and its value offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_ids = np.repeat(np.arange(len(counts)), counts)
    return run_ids, np.arange(len(run_ids)) - counts_to_offsets(counts)[run_ids]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def rows_to_binary(matrix: np.ndarray) -> pa.Array:
    """Encode each matrix row as a fixed-size binary value."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.ravel())]
    )


def dense_ranks(values: pa.Array) -> np.ndarray:
    """Return the zero-based dense rank of each value, in ascending order of value."""
    return pc.rank(values, tiebreaker="dense").to_numpy().astype(np.int64) - 1


def representative_indices(ids: np.ndarray) -> np.ndarray:
    """Return the index of one occurrence of each ID. IDs must be contiguous and start at 0."""
    indices = np.empty(ids.max(initial=-1) + 1, np.int64)
    indices[ids] = np.arange(len(ids))
    return indices


def lists_by_owner(
    owner_ids: np.ndarray, values: pa.Array, n_owners: int
) -> pa.ListArray:
    """Group `values` into one list per owner. The input must be sorted by owner ID."""
    offsets = np.searchsorted(owner_ids, np.arange(n_owners + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def split_words(texts: pa.Array, byte_table: bytes) -> pa.ListArray:
    """Translate each byte through `byte_table`, then split on ASCII whitespace."""
    data, offsets = byte_view(texts)
    translated = to_binary_array(data.tobytes().translate(byte_table), offsets).view(
        pa.string()
    )
    tokens = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(translated))
    # Splitting a blank text yields a single empty token, which must be filtered out.
    non_empty = pc.binary_length(tokens.values).to_numpy() > 0
    if non_empty.all():
        return tokens
    word_offsets = counts_to_offsets(non_empty)[tokens.offsets.to_numpy()]
    return pa.ListArray.from_arrays(
        word_offsets.astype(np.int32), tokens.values.filter(non_empty)
    )


def text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: DataType | str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to slices of about `slice_bytes` of whole texts.

    A task's working memory therefore depends on its longest text, not on Spark's batch size.
    """

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        freeze_imports()
        starts = run_starts(byte_view(texts)[1][:-1] // slice_bytes).tolist() or [0]
        bounds = pairwise([*starts, len(texts)])
        return pa.concat_arrays([func(texts[start:stop]) for start, stop in bounds])

    return arrow_udf(apply_in_slices, return_type)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by `key` so that no key spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        if sum(map(len, pending)) + len(batch) >= min_rows:
            keys = batch[key]
            fields = keys.flatten() if pa.types.is_struct(keys.type) else [keys]
            if split_idx := max(
                run_starts(field.to_numpy()).max(initial=0) for field in fields
            ):
                yield pa.concat_batches([*pending, batch[:split_idx]])
                pending, batch = [], batch[split_idx:]
        pending.append(batch)
    if any(map(len, pending)):
        yield pa.concat_batches(pending)
