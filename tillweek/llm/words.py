"""Vectorized 64-bit hashing of words and word n-grams over batches of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from tillweek.llm.arrays import flatten_bytes, concat_ranges

# Constants from the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Longer words are rare and cheaper to hash individually.
_MAX_COMMON_WORD_BYTES = 48
_BYTE_PREFIX_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes (spaces, tabs, and line and page breaks)."""
    return (data == 32) | (data - 9 < 5)


def is_ascii_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes in A-Z or a-z."""
    return (data | 32) - 97 < 26


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase ASCII letters, leaving other bytes unchanged."""
    return data | ((data - 65 < 26).view(np.uint8) << 5)


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of the words in a batch of texts, delimited by ASCII whitespace.

    Attributes:
        data: Concatenated bytes of all texts.
        text_bounds: Byte offsets delimiting each text in ``data``.
        starts: Start offset of each word in ``data``.
        ends: Exclusive end offset of each word in ``data``.
        bounds: Offsets into ``starts`` and ``ends`` delimiting each text's words.
    """

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> WordSpans:
        """Split ``texts`` into words. A null text has no words."""
        data, text_offsets = flatten_bytes(texts)
        is_word_byte = ~is_space(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        word_offsets = np.searchsorted(starts, text_offsets)
        return cls(
            lower_ascii(data) if lower else data,
            text_offsets,
            starts,
            ends,
            word_offsets,
        )

    def hashes(self) -> np.ndarray:
        """Return one hash per word."""
        return hash_spans(self.data, self.starts, self.ends)

    def windows(self, size: int) -> np.ndarray:
        """Return the start index of every sliding window of ``size`` words within a single text."""
        return concat_ranges(
            self.bounds[:-1], np.maximum(np.diff(self.bounds) - size + 1, 0)
        )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span in eight-byte blocks. Optimised for mostly short spans."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = lengths.astype(np.uint64) * GOLDEN_RATIO_64
    pending = np.arange(len(lengths))
    for offset in range(0, _MAX_COMMON_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        block = (
            uint64_view[starts[pending] + offset]
            & _BYTE_PREFIX_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ block)
        pending = pending[remaining_bytes > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the n-gram of ``size`` words at each position by repeatedly doubling the window."""
    window_size = 1
    while window_size < size:
        step = min(window_size, size - window_size)
        hashes = mix64(hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:])
        window_size += step
    return hashes
