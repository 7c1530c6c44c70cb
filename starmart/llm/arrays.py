"""Ragged arrays that store many texts or lists in one numpy array for vectorized batch processing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows. Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_arrow(
        cls, column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
    ) -> RaggedArray:
        """Wrap a null-free Arrow column, reading lists as their elements and binary or text as packed ``dtype``."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if pa.types.is_list(column.type):
            return cls.of(
                column.flatten().to_numpy(), column.value_lengths().to_numpy()
            )
        if not len(column):
            return cls(np.empty(0, dtype), np.zeros(1, np.int64))
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_characters(cls, texts: list[str]) -> RaggedArray:
        """Build an array with one row of Unicode code points per text."""
        return cls.of(
            np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32),
            list(map(len, texts)),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def holding(self, values: np.ndarray) -> RaggedArray:
        """Return an array with the same offsets and the given ``values``."""
        return RaggedArray(values, self.offsets)

    def take(self, row_indexes: np.ndarray) -> RaggedArray:
        starts = self.offsets[row_indexes]
        lengths = self.offsets[row_indexes + 1] - starts
        return RaggedArray.of(self.values[span_indexes(starts, lengths)], lengths)

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values by a boolean ``mask``, preserving the number of rows."""
        indexes = np.flatnonzero(mask)
        return RaggedArray(self.values[indexes], np.searchsorted(indexes, self.offsets))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, which must align with ``self.values``, per row. Empty rows sum to 0."""
        totals = np.zeros(
            len(self), np.int64 if values.dtype.kind in "biu" else values.dtype
        )
        non_empty_rows = np.flatnonzero(self.lengths)
        totals[non_empty_rows] = np.add.reduceat(
            values, self.offsets[non_empty_rows], dtype=totals.dtype
        )
        return totals

    def chunks(self, size: int) -> Iterator[tuple[slice, RaggedArray]]:
        """Yield ``(row slice, chunk)`` pairs of about ``size`` values each, without splitting rows."""
        boundaries = [*np.flatnonzero(run_start_mask(self.starts // size)), len(self)]
        for start, stop in pairwise(boundaries):
            offsets = self.offsets[start : stop + 1]
            yield slice(start, stop), RaggedArray(
                self.values[offsets[0] : offsets[-1]], offsets - offsets[0]
            )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array with each row's values packed as bytes."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def distinct(self) -> tuple[RaggedArray, np.ndarray]:
        """Return the distinct rows and each original row's index into them."""
        encoded = self.to_binary().dictionary_encode()
        return (
            RaggedArray.from_arrow(encoded.dictionary, self.values.dtype),
            encoded.indices.to_numpy(),
        )


def span_indexes(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated index ranges of the given spans."""
    output_offsets = np.cumsum(lengths) - lengths
    indexes = np.repeat(starts - output_offsets, lengths)
    indexes += np.arange(len(indexes))
    return indexes


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and each value that differs from its predecessor."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def find_true_runs(flags: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Return the start indexes into ``flags.values`` and the lengths of each row's runs of true values."""
    mask = flags.values
    continues_run = np.zeros(len(mask) + 1, bool)
    np.logical_and(mask[1:], mask[:-1], out=continues_run[1:-1])
    continues_run[flags.offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    ends = np.flatnonzero(mask & ~continues_run[1:])
    return (
        RaggedArray(starts, np.searchsorted(starts, flags.offsets)),
        ends + 1 - starts,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def read_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, including ``len(data)``, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def low_bytes(values: np.ndarray, num_bytes: np.ndarray | int) -> np.ndarray:
    """Keep only the first (lowest) ``num_bytes`` bytes of each value from `read_uint64_windows`."""
    return values & _LOW_BYTE_MASKS[np.minimum(num_bytes, 8)]


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span."""
    windows = read_uint64_windows(data)
    hashes = (
        mix64(low_bytes(windows[starts], lengths))
        + lengths.astype(np.uint64) * HASH_MULTIPLIER
    )
    long_spans = np.flatnonzero(lengths > 8)
    tail_block_counts = (lengths[long_spans] - 1) // 8
    byte_offsets = 8 * span_indexes(1, tail_block_counts)
    span_ids = np.repeat(long_spans, tail_block_counts)
    tail_blocks = low_bytes(
        windows[starts[span_ids] + byte_offsets], lengths[span_ids] - byte_offsets
    )
    np.add.at(
        hashes,
        span_ids,
        mix64(mix64(tail_blocks) + byte_offsets.astype(np.uint64) * HASH_MULTIPLIER),
    )
    return mix64(hashes)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, payload: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``key`` to about ``size`` values of ``payload`` each, never splitting a key group."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        group_starts = np.flatnonzero(run_start_mask(combined[key].to_numpy()))
        splits = group_starts[
            run_start_mask(
                RaggedArray.from_arrow(combined[payload]).offsets[group_starts] // size
            )
        ]
        yield from (combined[start:stop] for start, stop in pairwise(splits))
        pending = [combined[splits[-1] :]]
    yield from pending
