"""NumPy and Arrow utilities for vectorized processing inside Spark tasks.

Texts are stored in one flat array; ``offsets`` holds the start of each and the end of the last.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 1 << 20

# SplitMix64 constants (all odd).
_SPLITMIX_GAMMA = 0x9E3779B97F4A7C15
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the text that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0."""
    totals = np.zeros(len(offsets) - 1, np.int64)
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=np.int64)
    return totals


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def mix64(numbers: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with SplitMix64. Distinct inputs never collide."""
    hashes = (numbers.astype(np.uint64) + np.uint64(1)) * np.uint64(_SPLITMIX_GAMMA)
    hashes = (hashes ^ (hashes >> 30)) * _SPLITMIX_MULTIPLIERS[0]
    hashes = (hashes ^ (hashes >> 27)) * _SPLITMIX_MULTIPLIERS[1]
    return hashes ^ (hashes >> 31)


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a window from 1 to ``width``, at most doubling it per step."""
    span = 1
    while span < width:
        yield (step := min(span, width - span))
        span += step


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` well-mixed 64-bit values."""
    factors = mix64(np.arange(width.bit_length())) | np.uint64(3)
    for step, factor in zip(_doubling_steps(width), factors):
        shifted = values[step:]
        values = values[:-step] * factor
        values += shifted
    return values


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    for step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and their offsets. Null texts are treated as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array without copying. Inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_values(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened list values and their offsets. Null lists are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(), lengths_to_offsets(lengths)


def bounded_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices of total size at most ``max_size``. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    return bounded_slices(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def apply_in_slices(
    func: Callable[[pa.Array], pa.Array], texts: pa.Array, max_bytes: int
) -> pa.Array:
    results = [func(texts[row_slice]) for row_slice in text_slices(texts, max_bytes)]
    return pa.concat_arrays(results) if results else func(texts)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, max_bytes: int = SLICE_BYTES
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to size-bounded slices of whole texts.

    Intermediate arrays are many times larger than their input, so this bounds task memory
    by the slice size or the longest text, regardless of Spark's Arrow batch size.
    """

    def process_batch(texts: pa.Array) -> pa.Array:
        results = apply_in_slices(func, texts, max_bytes)
        # Workers are reused across tasks, and Arrow would retain freed memory for their lifetime.
        pa.default_memory_pool().release_unused()
        return results

    return arrow_udf(process_batch, return_type)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group of consecutive rows with equal integer ``keys``.

    This costs microseconds per group, whereas ``applyInArrow`` costs a round trip to the JVM.
    """
    buffer, current_key = [], None
    for batch in batches:
        columns = [batch[key].to_numpy() for key in keys]
        starts = np.flatnonzero(
            np.any([run_starts(column) for column in columns], axis=0)
        )
        for start, stop in pairwise([*starts.tolist(), len(batch)]):
            key = [column[start] for column in columns]
            if buffer and key != current_key:
                yield _concat_batches(buffer)
                buffer = []
            buffer.append(batch[start:stop])
            current_key = key
    if buffer:
        yield _concat_batches(buffer)


def _concat_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return batches[0] if len(batches) == 1 else pa.concat_batches(batches)


def coalesce_batches(
    chunks: Iterable[Sequence[np.ndarray]],
    names: Sequence[str],
    batch_size: int = 8_192,
) -> Iterator[pa.RecordBatch]:
    """Coalesce small chunks of column arrays into larger record batches."""
    buffer, size = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        size += len(chunk[0]) + 1
        if size >= batch_size:
            yield from _build_batch(buffer, names)
            buffer, size = [], 0
    yield from _build_batch(buffer, names)


def _build_batch(
    chunks: list[Sequence[np.ndarray]], names: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    if any(len(chunk[0]) for chunk in chunks):
        yield pa.record_batch(
            [np.concatenate(column) for column in zip(*chunks)], list(names)
        )
