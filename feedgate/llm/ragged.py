"""Ragged arrays: variable-length rows stored in one flat array, for vectorized NumPy operations on batches of text."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike

# 2**64 divided by the golden ratio: an odd multiplier that mixes its input into the high bits (Fibonacci hashing).
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: ArrayLike) -> Self:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_lists(cls, lists: pa.Array) -> Self:
        return cls.of_lengths(
            lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        )

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> Self:
        """Build a ragged byte array from an Arrow string or binary array, which must not contain nulls."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return self.spread(np.arange(len(self)))

    @property
    def positions(self) -> np.ndarray:
        """The zero-based position of each value within its row."""
        return np.arange(len(self.values)) - self.spread(self.offsets[:-1])

    def spread(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each entry of ``row_values`` once per element of the corresponding row."""
        return np.repeat(row_values, self.lengths)

    def holding(self, values: np.ndarray) -> Self:
        """Return a ragged array with the same row offsets and new ``values``."""
        return type(self)(values, self.offsets)

    def where(self, mask: np.ndarray) -> Self:
        return self.of_lengths(self.values[mask], self.sums(mask))

    def sums(self, flat_values: np.ndarray) -> np.ndarray:
        """Return per-row sums of a numeric or boolean array aligned with ``self.values``."""
        totals = np.zeros(
            len(self), np.float64 if flat_values.dtype.kind == "f" else np.int64
        )
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            flat_values, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def expand(self, table: Self) -> Self:
        """Replace each value with the elements of the ``table`` row at that index."""
        rows = table.to_lists().take(self.values)
        return type(self)(
            rows.flatten().to_numpy(), rows.offsets.to_numpy()[self.offsets]
        )

    def windows(self, width: int, radix: int = GOLDEN_RATIO_64) -> Self:
        """Return a 64-bit key for the sliding window of ``width`` values ending at each position.

        Windows are zero-padded at the start of a row. The key encodes the window as a base-``radix`` number, which is
        exact if it fits in 64 bits and a rolling hash otherwise.
        """
        keys = digits = self.values.astype(np.uint64)
        starts = self.offsets[:-1][self.lengths > 0]
        for _ in range(width - 1):
            keys = np.roll(keys, 1)
            keys[starts] = 0
            keys *= np.uint64(radix)
            keys += digits
        return self.holding(keys.view(np.int64))

    def to_lists(self) -> pa.Array:
        return pa.LargeListArray.from_arrays(self.offsets, self.values)

    def to_binaries(self) -> pa.Array:
        """Return an Arrow binary array containing each row's raw bytes."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return sorted distinct values. On 64-bit keys, sorting is several times faster than ``np.unique``'s hashing."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def hash64(keys: np.ndarray) -> np.ndarray:
    """Return an unsigned 64-bit hash of each integer."""
    hashes = keys.astype(np.uint64) * np.uint64(GOLDEN_RATIO_64)
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(GOLDEN_RATIO_64)
    return hashes
