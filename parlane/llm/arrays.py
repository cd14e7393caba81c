"""Vectorised helpers for processing Arrow batches in Spark tasks.

A ragged array is stored as flat values and ``offsets``: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

BATCH_BYTES = 4 << 20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_list(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each value within its list."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def reduce_lists(
    operation: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each list with ``operation``, returning zero for empty lists."""
    non_empty = np.diff(offsets) > 0
    reduced = operation.reduceat(values, offsets[:-1][non_empty])
    result = np.zeros((len(non_empty), *reduced.shape[1:]), reduced.dtype)
    result[non_empty] = reduced
    return result


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return reduce_lists(np.add, values, offsets)


def sorted_unique_per_list(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each list in ascending order and deduplicate it, returning the new values and offsets."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return values[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets]


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow list array, treating null lists as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Encode each list as raw bytes, which Spark transfers much faster than an array column."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets, pa.py_buffer(values.tobytes())],
    )


def from_binary(
    column: pa.Array, dtype: np.typing.DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a binary or string column, which must not contain nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def limit_batch_bytes(
    batches: Batches, column: str = "text", limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches to roughly ``limit`` bytes of ``column`` each, to bound task memory."""
    for batch in batches:
        # Spark's batches slightly overshoot their limit, so allow headroom to avoid a tiny trailing batch.
        for row_slice in slice_by_size(
            pc.binary_length(batch[column]).to_numpy(), limit + limit // 8
        ):
            yield batch[row_slice]
    # Python workers are reused across tasks, and would otherwise retain their peak memory in later stages.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def group_batches(batches: Batches, keys: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group of consecutive rows with equal integer ``keys``."""
    pending, last_key = [], None
    for batch in filter(len, batches):
        row_keys = np.column_stack([batch[name].to_numpy() for name in keys])
        starts = [
            0,
            *(np.flatnonzero((row_keys[1:] != row_keys[:-1]).any(axis=1)) + 1).tolist(),
        ]
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            if pending and (row_keys[start] != last_key).any():
                yield pa.concat_batches(pending)
                pending = []
            pending.append(batch[start:end])
            last_key = row_keys[start]
    if pending:
        yield pa.concat_batches(pending)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning the non-empty words and per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(non_empty),
        lengths_to_offsets(non_empty)[word_lists.offsets.to_numpy()],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of 64-bit values."""
    return mix64((first + _HASH_MULTIPLIER) * _HASH_MULTIPLIER + second)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each string."""
    data, offsets = from_binary(strings)
    lengths = np.diff(offsets)
    block_offsets = lengths_to_offsets((lengths + 7) // 8)
    string_idx = parent_indices(block_offsets)
    block_idx = positions_in_list(block_offsets)
    remaining_bytes = (lengths[string_idx] - 8 * block_idx).astype(np.uint64)
    uint64_view = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=1)
    blocks = uint64_view[offsets[string_idx] + 8 * block_idx] << (
        8 * (8 - np.minimum(remaining_bytes, 8))
    )
    return list_sums(combine_hashes(remaining_bytes, blocks), block_offsets)


class StringMemoizer:
    """Memoizes a vectorised function of distinct strings, evicting entries once the cache exceeds ``max_bytes``."""

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.Array],
        result_type: pa.DataType,
        max_bytes: int = 48 << 20,
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._strings = pa.array([], pa.string())
        self._results = pa.array([], result_type)

    def __call__(self, distinct_strings: pa.Array) -> pa.Array:
        if self._strings.nbytes + self._results.nbytes > self._max_bytes:
            # Frequent strings tend to appear early, so evict the newer half of the cache.
            half = len(self._strings) // 2
            self._strings, self._results = self._strings[:half], self._results[:half]
        # Build the hash table on the batch, which is the smaller side.
        batch_idx = (
            pc.index_in(self._strings, distinct_strings).fill_null(-1).to_numpy()
        )
        cache_idx = np.full(len(distinct_strings), -1)
        cache_idx[batch_idx[batch_idx >= 0]] = np.flatnonzero(batch_idx >= 0)
        misses = np.flatnonzero(cache_idx < 0)
        if len(misses):
            cache_idx[misses] = len(self._strings) + np.arange(len(misses))
            uncached = distinct_strings.take(misses)
            self._strings = pa.concat_arrays([self._strings, uncached])
            self._results = pa.concat_arrays([self._results, self._compute(uncached)])
        return self._results.take(cache_idx)
