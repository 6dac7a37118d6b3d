"""Build word shingle sets as sorted hash arrays and cluster similar sets within a tile."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from tillweek.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    find_run_starts,
)
from tillweek.llm.words import WordSpans, hash_ngrams

# Enough bits for a bitmap to detect over 90% of the symmetric difference between two sets whose
# similarity is near typical thresholds.
BITMAP_BITS_PER_SHINGLE = 4


def build_shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``size``-word shingles, with row offsets.

    ASCII letters are lowercased. A shorter text yields one shingle, or none if it has no words.
    """
    words = WordSpans.of(texts, lower=True)
    hashes = words.hashes()
    word_counts = np.diff(words.bounds)
    ngram_counts = np.maximum(word_counts - size + 1, 0)
    is_short = (word_counts > 0) & (ngram_counts == 0)
    offsets = lengths_to_offsets(ngram_counts + is_short)
    shingles = np.zeros(offsets[-1], np.uint64)
    shingles[concat_ranges(offsets[:-1], ngram_counts)] = hash_ngrams(hashes, size)[
        words.windows(size)
    ]
    for row in np.flatnonzero(is_short):
        word_hashes = hashes[words.bounds[row] : words.bounds[row + 1]]
        shingles[offsets[row]] = xxhash.xxh3_64_intdigest(word_hashes)
    shingles = shingles.view(np.int64)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_indices = find_run_starts(offsets_to_row_indices(offsets), shingles)
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def hash_shingle_sets(shingles: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Return a 16-byte digest for each set. Identical sets have the same digest."""
    return [
        xxhash.xxh3_128_digest(shingles[start:end])
        for start, end in pairwise(offsets.tolist())
    ]


class Tile:
    """A block of non-empty shingle sets of similar size, each with a bitmap signature.

    Each shingle toggles one bit, so shared shingles cancel when two bitmaps are XORed. The Hamming
    distance is therefore a lower bound on the size of the symmetric difference (Sandes, Teodoro
    and Melo, "Bitmap Filter", 2020).
    """

    def __init__(self, shingles: np.ndarray, offsets: np.ndarray) -> None:
        self._sets = np.split(shingles, offsets[1:-1])
        self._sizes = np.diff(offsets)
        bitmap_words = int(self._sizes.max()) * BITMAP_BITS_PER_SHINGLE // 64 + 1
        self._bitmaps = np.zeros((len(self._sizes), bitmap_words), np.uint64)
        flat_indices = (
            offsets_to_row_indices(offsets) * bitmap_words
            + (shingles >> 6) % bitmap_words
        )
        np.bitwise_xor.at(
            self._bitmaps.reshape(-1),
            flat_indices,
            1 << (shingles & 63).view(np.uint64),
        )

    def overlap_bounds(self, index: int, candidates: np.ndarray) -> np.ndarray:
        """Return an upper bound on the intersection size of set ``index`` with each candidate."""
        distances = np.bitwise_count(
            self._bitmaps[candidates] ^ self._bitmaps[index]
        ).sum(1, np.int64)
        size = self._sizes[index]
        candidate_sizes = self._sizes[candidates]
        return np.minimum(
            (size + candidate_sizes - distances) // 2, np.minimum(size, candidate_sizes)
        )

    def overlap(self, index: int, candidate: int) -> int:
        """Return the exact number of shingles shared by two sets."""
        left = self._sets[index]
        right = self._sets[candidate]
        return np.count_nonzero(
            right.take(right.searchsorted(left), mode="clip") == left
        )

    def merge_labels(
        self, labels: np.ndarray, split: int | None, threshold_pct: int
    ) -> np.ndarray:
        """Assign each connected component of similar sets its minimum label.

        Sets are connected when their Jaccard similarity is at least ``threshold_pct`` percent. If
        ``split`` is given, only pairs with one set before that index and one at or after it are
        compared. Pairs that already share a label are skipped, so ``n`` near-duplicates take about
        ``n`` comparisons.
        """
        labels = labels.copy()
        for index in range(len(labels) - 1 if split is None else split):
            first_candidate = index + 1 if split is None else split
            candidates = first_candidate + np.flatnonzero(
                labels[first_candidate:] != labels[index]
            )
            if not len(candidates):
                continue
            min_overlaps = -(
                -threshold_pct
                * (self._sizes[index] + self._sizes[candidates])
                // (100 + threshold_pct)
            )
            may_match = self.overlap_bounds(index, candidates) >= min_overlaps
            for candidate, min_overlap in zip(
                candidates[may_match].tolist(), min_overlaps[may_match].tolist()
            ):
                if (
                    labels[candidate] != labels[index]
                    and self.overlap(index, candidate) >= min_overlap
                ):
                    min_label, max_label = sorted((labels[index], labels[candidate]))
                    labels[labels == max_label] = min_label
        return labels
