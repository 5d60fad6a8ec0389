"""NumPy and Arrow helpers for processing data within a partition."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that a task processes at a time. Intermediate arrays use tens of times as much memory.
CHUNK_BYTES = 4 * 2**20
_ROW_OVERHEAD = 64


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into consecutive slices whose total size, excluding the last item, is below `limit`."""
    starts = find_run_starts((np.cumsum(sizes) - sizes) // limit)
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    ]


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in bytes, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def chunk_text_arrays(
    arrays: Iterable[pa.Array], limit: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Split text arrays into chunks of about `limit` bytes."""
    return (
        chunk["text"]
        for chunk in chunk_text_batches(
            (pa.record_batch({"text": texts}) for texts in arrays), limit
        )
    )


def chunk_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about `limit` bytes in the `text` column."""
    for batch in batches:
        for chunk_slice in slice_by_size(
            byte_lengths(batch["text"]) + _ROW_OVERHEAD, limit
        ):
            yield batch[chunk_slice]
            # Arrow's pool would otherwise retain the memory freed after each chunk, leaving it unavailable to NumPy.
            pa.default_memory_pool().release_unused()


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `column` so that rows with the same key are in the same batch."""
    pending = []
    for batch in filter(len, batches):
        last_group_start = find_run_starts(batch[column].to_numpy())[-1]
        if last_group_start or (
            pending and pending[-1][column][-1] != batch[column][0]
        ):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their boundary offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Split the bytes of `data` into consecutive binary values of the given sizes."""
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(sizes).astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Serialise each row of a matrix as one binary value."""
    return to_binary_array(
        matrix.reshape(-1), np.full(len(matrix), matrix.shape[1] * matrix.itemsize)
    )


def binary_to_matrix(rows: pa.Array, dtype: type) -> np.ndarray:
    """Deserialise the output of `matrix_to_binary` into a matrix."""
    return flatten_to_bytes(rows)[0].view(dtype).reshape(len(rows), -1)


def compress_integers(values: np.ndarray) -> bytes:
    """Compress non-negative integers. Splitting them into byte planes greatly improves the compression ratio."""
    values = values.astype(np.min_scalar_type(values.max(initial=0)))
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T
    return np.array(planes.shape, np.int64).tobytes() + pa.compress(
        planes.tobytes(), "zstd", asbytes=True
    )


def inflated(packed: bytes) -> np.ndarray:
    """Decompress the output of `compress_integers` into 64-bit integers."""
    width, count = np.frombuffer(packed, np.int64, 2).tolist()
    planes = np.frombuffer(
        pa.decompress(packed[16:], width * count, "zstd"), np.uint8
    ).reshape(width, count)
    return np.stack(planes, axis=1).view(f"u{width}").ravel().astype(np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of `sizes` with a leading 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + size) for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_start)


def min_by_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the group minimum for each item. Group IDs must be dense and start at 0."""
    group_mins = np.full(
        group_ids.max(initial=0) + 1, np.iinfo(values.dtype).max, values.dtype
    )
    np.minimum.at(group_mins, group_ids, values)
    return group_mins[group_ids]


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values, in O(log width) passes."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def merge_spans(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each group. Group IDs and positions must be below 2**31."""
    base = group_ids.astype(np.int64) << 32
    starts = np.sort(base + starts)
    ends = np.sort(base + ends)
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > ends[:-1]
    starts = starts[is_start]
    ends = ends[np.roll(is_start, -1)]
    return starts >> 32, starts.astype(np.int32), ends.astype(np.int32)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
