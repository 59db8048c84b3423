"""NumPy and Arrow helpers for vectorized processing of text batches within a task."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    values = values.astype(np.uint64) + GOLDEN_RATIO_64
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def mark_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal keys."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_run_start


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix with one row per list."""
    combined = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return combined.flatten().to_numpy().reshape(len(lists), width)


class RaggedArray(NamedTuple):
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> Self:
        """Build one row of UTF-8 bytes per string. The input must not contain nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array | pa.ChunkedArray) -> Self:
        array = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
        return cls(
            array.flatten().to_numpy(zero_copy_only=False),
            sizes_to_offsets(array.value_lengths().fill_null(0)),
        )

    @classmethod
    def of_matrix(cls, matrix: np.ndarray) -> Self:
        return cls(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def spread(self, per_row: np.ndarray) -> np.ndarray:
        """Repeat each row's entry in ``per_row`` once per element of that row."""
        return np.repeat(per_row, self.sizes)

    def rows(self) -> np.ndarray:
        return self.spread(np.arange(len(self.offsets) - 1))

    def positions(self) -> np.ndarray:
        """Return each value's index within its row."""
        return np.arange(len(self.values)) - self.spread(self.offsets[:-1])

    def sums(self) -> np.ndarray:
        """Sum each row of integers or booleans, modulo 2**64."""
        prefix_sums = np.zeros(len(self.values) + 1, np.uint64)
        np.cumsum(self.values, dtype=np.uint64, out=prefix_sums[1:])
        return np.diff(prefix_sums[self.offsets])

    def holding(self, values: np.ndarray) -> Self:
        """Return a ragged array with the same offsets and the given values."""
        return self._replace(values=values)

    def where(self, mask: np.ndarray) -> Self:
        indices = np.flatnonzero(mask)
        return type(self)(self.values[indices], np.searchsorted(indices, self.offsets))

    def distinct(self) -> Self:
        """Sort and deduplicate the values within each row."""
        values = self.values.copy()
        for row in np.split(values, self.offsets[1:-1]):
            row.sort()
        is_run_start = mark_run_starts(values)
        is_run_start[self.offsets[:-1][self.sizes > 0]] = True
        return self.holding(values).where(is_run_start)

    def runs(self) -> tuple[Self, np.ndarray]:
        """Return the starts and exclusive ends of each row's runs of true values, as indices into ``values``."""
        is_boundary = np.zeros(len(self.values) + 1, bool)
        is_boundary[self.offsets] = True
        prev = np.append(False, self.values)
        curr = np.append(self.values, False)
        starts = np.flatnonzero(curr & (~prev | is_boundary))
        return type(self)(
            starts, np.searchsorted(starts, self.offsets)
        ), np.flatnonzero(prev & (~curr | is_boundary))

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array, reinterpreting uint64 as int64 because Spark has no unsigned types."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), values)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span, based only on its content."""
    lengths = ends - starts
    n_chunks = (lengths + 7) >> 3
    chunks = RaggedArray(np.repeat(starts, n_chunks), sizes_to_offsets(n_chunks))
    index = chunks.positions()
    byte_offsets = chunks.values + 8 * index
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    excess_bits = 8 * np.maximum(byte_offsets + 8 - chunks.spread(ends), 0)
    content = uint64_view[byte_offsets] << excess_bits.view(np.uint64)
    return mix64(
        chunks.holding(mix64(content + index.view(np.uint64) * GOLDEN_RATIO_64)).sums()
        + lengths.view(np.uint64)
    )
