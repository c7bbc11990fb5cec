"""NumPy helpers for working on many texts at once inside a task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa

_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class RaggedArray:
    """Rows of unequal length, end to end: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: Sequence[int]) -> RaggedArray:
        """Values cut into rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_owners(
        cls, values: np.ndarray, owners: np.ndarray, n_rows: int
    ) -> RaggedArray:
        """Values with the ascending number of the row that each belongs to."""
        return cls.of_lengths(values, np.bincount(owners, minlength=n_rows))

    @classmethod
    def of_lists(cls, rows: Sequence[Sequence], dtype: type) -> RaggedArray:
        """Rows from Python lists."""
        return cls.of_lengths(
            np.fromiter(chain.from_iterable(rows), dtype), [len(row) for row in rows]
        )

    @classmethod
    def of_arrow(cls, array: pa.Array, dtype: type = np.uint8) -> RaggedArray:
        """A view of an Arrow list array, or of a binary array whose bytes are values of ``dtype``."""
        if array.type.num_fields:
            return cls.of_lengths(
                array.flatten().to_numpy(), array.value_lengths().to_numpy()
            )
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, rows: np.ndarray) -> RaggedArray:
        """Some rows, in the given order."""
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        return RaggedArray.of_lengths(
            self.values[concat_ranges(self.offsets[rows], lengths)], lengths
        )

    def where(self, wanted: np.ndarray) -> RaggedArray:
        """The same rows with only the values that ``wanted`` marks."""
        kept = np.flatnonzero(wanted)
        return RaggedArray(self.values[kept], np.searchsorted(kept, self.offsets))

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Per row, the total of ``terms``, which has a number or a vector for each value."""
        totals = np.zeros((len(self), *terms.shape[1:]), terms.dtype)
        filled = self.lengths > 0
        totals[filled] = np.add.reduceat(terms, self.offsets[:-1][filled])
        return totals

    def frequencies(self) -> tuple[RaggedArray, np.ndarray]:
        """Each row's distinct values in ascending order, and how often each occurs. Values must fit 32 bits."""
        pairs, counts = unique_counts(self.owners << 32 | self.values)
        return RaggedArray.of_owners(pairs & 0xFFFFFFFF, pairs >> 32, len(self)), counts

    def hashes(self) -> np.ndarray:
        """The unsigned 64-bit hash of each row."""
        return SpanHasher(self.values)(self.offsets[:-1], self.offsets[1:])

    def to_binary(self) -> pa.Array:
        """The bytes of each row, as an Arrow array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        """The values of each row, as an Arrow array."""
        return pa.LargeListArray.from_arrays(self.offsets, self.values)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for each pair, end to end."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """True for each value that differs from the one before it."""
    heads = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=heads[1:])
    return heads


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in ascending order, and how often each occurs."""
    values = np.sort(values)
    heads = np.flatnonzero(run_start_mask(values))
    return values[heads], np.diff(heads, append=len(values))


def batch_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive rows whose sizes add up to less than ``limit`` plus their last row."""
    heads = np.flatnonzero(run_start_mask((np.cumsum(sizes) - sizes) // limit))
    return pairwise([*heads.tolist(), len(sizes)])


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of unsigned 64-bit values: the finalizer of SplitMix64."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


class SpanHasher:
    """Hashes any span of a sequence in constant time, from the prefix sums of a polynomial.

    A hash depends on the span's content alone, not on its place or on the rest of the sequence.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        powers, self._inverses = _hash_power_tables(max(len(symbols).bit_length(), 21))
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum((symbols + np.uint64(1)) * powers[: len(symbols)], out=self._sums[1:])

    def __call__(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return splitmix64_mix(
            (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
        )


def release_memory() -> None:
    """Hand freed memory and the hash tables back to the system. A worker outlives its task and would sit on them."""
    _hash_power_tables.cache_clear()
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


@lru_cache(maxsize=1)
def _hash_power_tables(size_bits: int) -> list[np.ndarray]:
    return [
        np.cumprod(np.full(1 << size_bits, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    ]
