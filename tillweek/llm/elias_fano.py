"""Elias-Fano encoding: near-optimal compression of sorted integers with random access.

For ``n`` values up to ``u``, the low ``log2(u / n)`` bits are stored verbatim. The high bits are
unary-coded: value ``i`` sets bit ``high + i``. This takes about ``2 + log2(u / n)`` bits per value.
To *select* the ``i``-th set bit without scanning from the start, the position of every 256th set
bit is sampled, adding 1/8 bit per value. See Vigna, "Quasi-Succinct Indices" (2013).
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

SAMPLE_STEP = 256

# Header fields: value count, low bits per value, and byte sizes of the low and high bit arrays.
_HEADER = struct.Struct("<4I")


@dataclass(frozen=True)
class EliasFano:
    """A non-decreasing sequence of unsigned 64-bit integers, which can be indexed like a list."""

    count: int
    low_width: int
    lows: np.ndarray
    highs: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode ``values``, which must be sorted in ascending order. Duplicates are allowed."""
        values = np.asarray(values).astype("<u8")
        if (values[1:] < values[:-1]).any():
            raise ValueError("Values must be in ascending order")
        mean_gap = int(values.max(initial=0)) // max(len(values), 1)
        low_width = max(mean_gap.bit_length() - 1, 0)
        low_bits = _unpack_bits(values.view(np.uint8)).reshape(-1, 64)[:, :low_width]
        set_positions = (values >> low_width).astype(np.int64) + np.arange(len(values))
        high_bits = np.zeros(set_positions.max(initial=-1) + 1, np.uint8)
        high_bits[set_positions] = 1
        packed = (
            np.packbits(bits, bitorder="little") for bits in (low_bits, high_bits)
        )
        return cls(
            len(values), low_width, *packed, set_positions[::SAMPLE_STEP].astype("<u4")
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        """Deserialize the output of ``to_bytes`` without decoding the values."""
        count, low_width, low_bytes, high_bytes = _HEADER.unpack_from(data)
        body = np.frombuffer(data, np.uint8)[_HEADER.size :]
        lows, highs, samples = np.split(body, [low_bytes, low_bytes + high_bytes])
        return cls(count, low_width, lows, highs, samples.view("<u4"))

    def to_bytes(self) -> bytes:
        """Serialize the header, low bits, high bits and select samples, in that order."""
        header = _HEADER.pack(
            self.count, self.low_width, len(self.lows), len(self.highs)
        )
        return (
            header + self.lows.tobytes() + self.highs.tobytes() + self.samples.tobytes()
        )

    def select(self, start: int, stop: int) -> np.ndarray:
        """Decode the slice ``start:stop``, scanning only the bits between the nearest samples."""
        if start >= stop:
            return np.zeros(0, np.uint64)
        start_sample = start // SAMPLE_STEP
        end_sample = -(-stop // SAMPLE_STEP)
        start_bit = int(self.samples[start_sample])
        end_bit = (
            int(self.samples[end_sample]) if end_sample < len(self.samples) else None
        )
        set_positions = start_bit + np.flatnonzero(
            _unpack_bits(self.highs, start_bit, end_bit)
        )
        highs = set_positions[start % SAMPLE_STEP :][: stop - start] - np.arange(
            start, stop
        )
        width = self.low_width
        low_bits = np.zeros((stop - start, 64), np.uint8)
        stored_bits = _unpack_bits(self.lows, start * width, stop * width)
        low_bits[:, :width] = stored_bits.reshape(len(highs), width)
        lows = np.packbits(low_bits, bitorder="little").view("<u8")
        return highs.astype(np.uint64) << width | lows

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, index: int) -> int:
        if not 0 <= index < self.count:
            raise IndexError(index)
        return int(self.select(index, index + 1)[0])


def _unpack_bits(
    packed: np.ndarray, start: int = 0, end: int | None = None
) -> np.ndarray:
    end = 8 * len(packed) if end is None else end
    return np.unpackbits(packed[start // 8 : -(-end // 8)], bitorder="little")[
        start % 8 :
    ][: end - start]
