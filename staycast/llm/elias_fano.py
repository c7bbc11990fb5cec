"""Elias-Fano encoding of sorted integers, with constant-time select (Vigna, "Quasi-succinct indices", 2013)."""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

# Sample the position of every 256th set bit, so select scans a few hundred bits on average.
SAMPLE_STEP = 256
# Header fields: value count, low bits per value, and byte length of the upper bit vector.
_HEADER = struct.Struct("<IBI")


@dataclass(frozen=True)
class EliasFano:
    """A sequence of ``size`` non-decreasing values up to ``u``, stored in about ``2 + log2(u / size)`` bits each.

    The ``low_bits`` least significant bits of each value are packed in ``lower``. The high bits of value ``i`` are
    the position of the ``i``-th set bit in ``upper``, minus ``i``. The last entry of ``samples`` marks the end
    of ``upper``.
    """

    size: int
    low_bits: int
    samples: np.ndarray
    upper: np.ndarray
    lower: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode sorted unsigned 64-bit values."""
        values = np.ascontiguousarray(values, "<u8")
        if (values[1:] < values[:-1]).any():
            raise ValueError("Elias-Fano coding needs values in ascending order.")
        size = len(values)
        low_bits = max(0, (int(values[-1]) // size).bit_length() - 1) if size else 0
        positions = (values >> low_bits).astype(np.int64) + np.arange(size)
        upper = np.zeros(positions[-1] + 1 if size else 0, bool)
        upper[positions] = True
        lower = np.unpackbits(
            values.view(np.uint8).reshape(size, 8), axis=1, bitorder="little"
        )[:, :low_bits]
        samples = np.append(positions[::SAMPLE_STEP], len(upper)).astype("<u4")
        return cls(
            size,
            low_bits,
            samples,
            *(np.packbits(bits, bitorder="little") for bits in (upper, lower)),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        """Return a zero-copy view over the output of ``to_bytes``, without decoding any values."""
        size, low_bits, upper_bytes = _HEADER.unpack_from(data)
        samples = np.frombuffer(data, "<u4", -(-size // SAMPLE_STEP) + 1, _HEADER.size)
        bits = np.frombuffer(data, np.uint8, offset=_HEADER.size + samples.nbytes)
        return cls(size, low_bits, samples, bits[:upper_bytes], bits[upper_bytes:])

    def to_bytes(self) -> bytes:
        """Serialize the header, samples, upper bits and lower bits, in that order."""
        header = _HEADER.pack(self.size, self.low_bits, len(self.upper))
        return (
            header
            + self.samples.tobytes()
            + self.upper.tobytes()
            + self.lower.tobytes()
        )

    def __len__(self) -> int:
        return self.size

    def __getitem__(self, index: int) -> int:
        return int(self.select(index, index + 1)[0])

    def select(self, start: int, stop: int) -> np.ndarray:
        """Decode the values at indices ``[start, stop)``, reading only the bits between the surrounding samples."""
        if not 0 <= start <= stop <= self.size:
            raise IndexError(f"No values {start} to {stop} among {self.size}.")
        start_bit = int(self.samples[start // SAMPLE_STEP])
        stop_bit = int(self.samples[-(-stop // SAMPLE_STEP)])
        positions = (
            start_bit
            + np.flatnonzero(_unpack_bits(self.upper, start_bit, stop_bit))[
                start % SAMPLE_STEP :
            ][: stop - start]
        )
        high = (positions - np.arange(start, stop)).astype(np.uint64)
        low = _unpack_bits(
            self.lower, start * self.low_bits, stop * self.low_bits
        ).reshape(stop - start, self.low_bits)
        return high << self.low_bits | low @ (
            np.uint64(1) << np.arange(self.low_bits, dtype=np.uint64)
        )


def _unpack_bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    return np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")[
        start % 8 :
    ][: stop - start]
