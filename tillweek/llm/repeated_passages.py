"""Deduplicate repeated passages across documents using a sparse suffix array.

A *window* is a sequence of ``min_words`` consecutive words. Its *minimiser* is the word n-gram with
the smallest hash, so identical windows have it at the same offset. Only suffixes that start at a
minimiser are indexed (about one in twenty), which is enough to find every repeated window.

1. Count minimisers and drop those unique to one document before shuffling any words.
2. Sort the suffixes at the remaining minimisers and compare adjacent ones to extend matches right.
3. Within each run of suffixes with a long enough common prefix, extend matches left. A match that
   covers a full window is kept in the earliest document and removed from the others.

To handle skew, very frequent minimisers are salted into slices of bounded size. Each slice is
deduplicated locally and emits one hash per retained window for deduplication across slices.

Words are compared by 32-bit hashes, so a collision extends a true match to an adjacent, different
word with a probability of about one in four billion.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillweek.llm.arrays import (
    as_binaries,
    as_lists,
    to_struct_array,
    lengths_to_offsets,
    byte_to_char_offsets,
    flatten_bytes,
    offsets_to_row_indices,
    concat_ranges,
    find_run_starts,
)
from tillweek.llm.corpus import (
    DOCUMENT_KEY,
    nest_with_document_key,
    document_key_columns,
    join_by_document,
)
from tillweek.llm.tasks import (
    Columns,
    map_groups,
    map_slices,
    with_computed_columns,
    working_stages,
)
from tillweek.llm.words import GOLDEN_RATIO_64, WordSpans, hash_ngrams, mix64
from tillweek.operators.joins import lookup_join
from tillweek.sources.scratch import release, stage

MIN_WORDS = 50
SUFFIXES_PER_SLICE = 256

_SUFFIXES_PER_BATCH = 16384
_SUFFIX_SCHEMA = (
    "minimiser long, slices long, doc long, variant long, position int, "
    "before binary, suffix binary"
)
# A word span [start, end) that also occurs in another document; ``goes`` marks it for removal.
# Rows with a ``window`` hash were retained by one slice and may still have duplicates in others.
_MATCH_SCHEMA = "doc long, variant long, start int, end int, goes boolean, minimiser long, window long"
_OUTPUT_COLUMN_TYPES = {
    "repeated_words": "long",
    "removed_words": "long",
    "removed_spans": "array<struct<start long, end long>>",
}


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    slice_size: int = SUFFIXES_PER_SLICE,
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that occur in an earlier document's ``text``.

    Words are split on ASCII whitespace, and matching is case- and punctuation-sensitive. Documents
    are ordered by ``doc_id`` with nulls last, and ties are broken by a hash of the text. Passages
    repeated only within one document are kept. Trailing whitespace is removed with each passage.

    Adds ``repeated_words`` (words in passages shared with any other document, earlier or later),
    ``removed_words`` and ``removed_spans`` (code point offsets into the original text), replacing
    existing columns with those names. All rows and other columns are preserved. Rows with the same
    id and text count as one document and get the same result. Null and empty texts are unchanged,
    long texts are never truncated, and empty input returns no rows.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    params = _WindowParams(min_words, max(min_words // 4, 1))
    with working_stages(documents.sparkSession) as stages:
        texts_df = documents.select(*document_key_columns(), "text")
        suffixes_df = _extract_suffixes(
            texts_df, _find_shared_minimisers(texts_df, params, slice_size), params
        )
        matches_df = stage(
            map_groups(
                suffixes_df,
                ["minimiser", "slice"],
                ["suffix"],
                params.compare,
                _MATCH_SCHEMA,
            )
        )
        spans = F.sort_array(F.collect_set(F.struct("start", "end", "goes"))).alias(
            "spans"
        )
        spans_df = stages.keep(
            stage(_merge_slice_matches(matches_df).groupBy(*DOCUMENT_KEY).agg(spans))
        )

    joined_df = join_by_document(nest_with_document_key(documents), spans_df, "left")
    matched_text = F.when(F.col("spans").isNotNull(), F.col("row.text"))
    schema = ", ".join(
        ["shortened binary", *map(" ".join, _OUTPUT_COLUMN_TYPES.items())]
    )
    deduped_df = with_computed_columns(
        joined_df, _remove_spans, schema, text=matched_text, spans=F.col("spans")
    )
    row = F.col("row").withField(
        "text", F.coalesce(F.col("shortened").cast("string"), "row.text")
    )
    for name in _OUTPUT_COLUMN_TYPES:
        row = row.withField(name, F.col(name))
    return deduped_df.select(row.alias("row")).select("row.*")


@dataclass(frozen=True)
class _WindowParams:
    """Window and n-gram sizes in words, with the executor-side operations that use them."""

    window: int
    gram: int

    def minimisers(
        self, words: WordSpans, hashes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each minimiser's hash, word position, and first and last window start."""
        ngram_hashes = hash_ngrams(hashes, self.gram)
        # Pack the position into the low 32 bits so that ties resolve to the leftmost n-gram.
        rolling_min = ngram_hashes >> 32 << 32 | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        covered = 1
        ngrams_per_window = self.window - self.gram + 1
        while covered < ngrams_per_window:
            step = min(covered, ngrams_per_window - covered)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            covered = covered + step
        windows = words.windows(self.window)
        min_positions = rolling_min[windows].astype(np.uint32).astype(np.int64)
        runs = np.append(find_run_starts(min_positions), len(min_positions))
        positions = min_positions[runs[:-1]]
        return (
            ngram_hashes[positions].view(np.int64),
            positions,
            windows[runs[:-1]],
            windows[runs[1:] - 1],
        )

    def compare(
        self, batch: pa.RecordBatch, group_starts: np.ndarray
    ) -> Iterator[Columns]:
        """Yield duplicate spans and cross-slice candidates from slices of sorted suffixes."""
        suffixes, suffix_lengths = self._padded(batch["suffix"])
        left_contexts, context_lengths = self._padded(batch["before"])
        prefix_lengths = _common_prefix_lengths(suffixes, suffix_lengths)
        prefix_lengths[group_starts] = 0

        # One entry per window: its suffix row and the number of its words preceding that suffix.
        window_counts = suffix_lengths + context_lengths - self.window + 1
        rows = offsets_to_row_indices(lengths_to_offsets(window_counts))
        left_lengths = -concat_ranges(-context_lengths, window_counts)
        is_run_start = prefix_lengths[:, None] < self.window - np.arange(self.window)
        run_ids = is_run_start.cumsum(axis=0, dtype=np.uint64)[rows, left_lengths]
        left_hashes = _prefix_hashes(left_contexts)[rows, left_lengths]
        doc, variant = (batch[name].to_numpy() for name in DOCUMENT_KEY)
        doc_rank = _ranks(doc, variant)[rows]
        min_rank, max_rank = _min_max_by_key(
            doc_rank, mix64(left_hashes + run_ids * GOLDEN_RATIO_64)
        )

        start = batch["position"].to_numpy()[rows] - left_lengths
        should_remove = doc_rank > min_rank
        span_offsets = np.append(
            find_run_starts(rows, should_remove, max_rank > min_rank), len(rows)
        )
        is_repeated = (max_rank > min_rank)[span_offsets[:-1]]

        def build_spans(first: np.ndarray, last: np.ndarray) -> Columns:
            doc_key = doc[rows[first]], variant[rows[first]]
            return (
                *doc_key,
                start[first],
                start[last] + self.window,
                should_remove[first],
            )

        nulls = pa.nulls(is_repeated.sum())
        yield *build_spans(
            span_offsets[:-1][is_repeated], span_offsets[1:][is_repeated] - 1
        ), nulls, nulls

        candidates = np.flatnonzero(
            ~should_remove & (batch["slices"].to_numpy()[rows] > 1)
        )
        if len(candidates):
            right_hashes = _prefix_hashes(suffixes)[
                rows[candidates], self.window - left_lengths[candidates]
            ]
            window_hashes = mix64(
                left_hashes[candidates] * GOLDEN_RATIO_64 + right_hashes
            ).view(np.int64)
            yield *build_spans(candidates, candidates), batch["minimiser"].take(
                rows[candidates]
            ), window_hashes

    def _padded(self, packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(packed)
        lengths = np.diff(offsets) // 4
        matrix = np.zeros((len(lengths), self.window), np.uint32)
        matrix[np.arange(self.window) < lengths[:, None]] = data.view(np.uint32)
        return matrix, lengths


def _common_prefix_lengths(suffixes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the longest common prefix length, in words, of each suffix and its predecessor."""
    match_lengths = (
        (suffixes[1:] == suffixes[:-1]).cumprod(axis=1, dtype=bool).sum(axis=1)
    )
    return np.append(
        0, np.minimum(match_lengths, np.minimum(lengths[1:], lengths[:-1]))
    )


def _min_max_by_key(values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return, for each element, the minimum and maximum value among elements with the same key."""
    order = np.argsort(keys)
    min_max = np.zeros((2, len(keys)), values.dtype)
    group_starts = find_run_starts(keys[order])
    aggregates = [
        ufunc.reduceat(values[order], group_starts)
        for ufunc in (np.minimum, np.maximum)
    ]
    min_max[:, order] = np.repeat(
        aggregates, np.diff(group_starts, append=len(keys)), axis=1
    )
    return min_max


def _prefix_hashes(words: np.ndarray) -> np.ndarray:
    """Hash the first ``n`` words of each row, for every prefix length ``n`` starting at 0."""
    hashes = np.zeros((words.shape[1] + 1, len(words)), np.uint64)
    for i, column in enumerate(words.T):
        hashes[i + 1] = mix64(hashes[i] + GOLDEN_RATIO_64 + column)
    return hashes.T


def _ranks(doc: np.ndarray, variant: np.ndarray) -> np.ndarray:
    order = np.lexsort([variant, doc])
    ranks = np.zeros(len(doc), np.int64)
    ranks[order] = offsets_to_row_indices(
        np.append(find_run_starts(doc[order], variant[order]), len(doc))
    )
    return ranks


def _find_shared_minimisers(
    texts_df: DataFrame, params: _WindowParams, slice_size: int
) -> DataFrame:
    """Return documents that share minimisers with others, listing the minimisers in ``shared``."""

    def count_minimisers(batch: pa.RecordBatch) -> Iterator[Columns]:
        words = WordSpans.of(batch["text"])
        hashes, positions, _, _ = params.minimisers(words, words.hashes())
        row_indices = np.searchsorted(words.bounds, positions, "right") - 1
        hashes = hashes[np.lexsort([hashes, row_indices])]
        run_starts = find_run_starts(row_indices, hashes)
        counts = to_struct_array(
            minimiser=hashes[run_starts],
            times=np.diff(run_starts, append=len(positions)),
        )
        offsets = np.searchsorted(
            row_indices[run_starts], np.arange(batch.num_rows + 1)
        )
        yield batch["doc"], batch["variant"], as_lists(counts, offsets)

    schema = "doc long, variant long, found array<struct<minimiser long, times long>>"
    doc_counts_df = stage(map_slices(texts_df, count_minimisers, schema))
    minimisers_df = doc_counts_df.select(*DOCUMENT_KEY, F.inline("found"))
    repeated_df = (
        minimisers_df.groupBy("minimiser")
        .agg(
            F.count("*").alias("documents"),
            F.ceil(F.sum("times") / slice_size).alias("slices"),
        )
        .where(F.col("documents") > 1)
        .drop("documents")
    )
    shared_df = stage(
        lookup_join(minimisers_df.drop("times"), repeated_df, "minimiser", "inner")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set(F.struct("minimiser", "slices")).alias("shared"))
    )
    release(doc_counts_df)
    return shared_df


def _extract_suffixes(
    texts_df: DataFrame, shared_df: DataFrame, params: _WindowParams
) -> DataFrame:
    """Extract the suffix and left context at each shared minimiser, limited to its windows."""

    def extract_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        words = WordSpans.of(batch["text"])
        hashes = words.hashes()
        shared = batch["shared"].flatten()
        shared_hashes, first_indices = np.unique(
            shared.field("minimiser").to_numpy(), return_index=True
        )
        slice_counts = shared.field("slices").to_numpy()[first_indices]
        hashes32 = hashes.astype(np.uint32)
        occurrences = np.stack(params.minimisers(words, hashes))
        occurrences = occurrences[:, np.isin(occurrences[0], shared_hashes)]
        for start in range(0, occurrences.shape[1], _SUFFIXES_PER_BATCH):
            minimiser, positions, first_window, last_window = occurrences[
                :, start : start + _SUFFIXES_PER_BATCH
            ]
            row_indices = np.searchsorted(words.bounds, positions, "right") - 1
            left_lengths = positions - first_window
            right_lengths = last_window + params.window - positions
            yield (
                minimiser,
                slice_counts[np.searchsorted(shared_hashes, minimiser)],
                *(batch[name].take(row_indices) for name in DOCUMENT_KEY),
                positions - words.bounds[row_indices],
                as_binaries(
                    hashes32[-concat_ranges(1 - positions, left_lengths)],
                    lengths_to_offsets(left_lengths),
                ),
                as_binaries(
                    hashes32[concat_ranges(positions, right_lengths)],
                    lengths_to_offsets(right_lengths),
                ),
            )

    salt = F.xxhash64(*DOCUMENT_KEY, "position", F.spark_partition_id())
    suffixes_df = map_slices(
        join_by_document(texts_df, shared_df), extract_batch, _SUFFIX_SCHEMA
    )
    return suffixes_df.withColumn("slice", F.pmod(salt, F.col("slices")))


def _merge_slice_matches(matches_df: DataFrame) -> DataFrame:
    """Union the duplicate spans found within slices with windows duplicated across slices."""
    candidates_df = matches_df.where(F.col("window").isNotNull())
    doc_key = F.struct(*DOCUMENT_KEY)
    duplicates_df = (
        candidates_df.groupBy("minimiser", "window")
        .agg(F.min(doc_key).alias("oldest"), F.max(doc_key).alias("newest"))
        .where(F.col("oldest") != F.col("newest"))
    )
    cross_slice_df = lookup_join(
        candidates_df, duplicates_df.drop("newest"), ["minimiser", "window"], "inner"
    )
    cross_slice_df = cross_slice_df.withColumn("goes", doc_key != F.col("oldest")).drop(
        "oldest"
    )
    return matches_df.where(F.col("window").isNull()).unionByName(cross_slice_df)


def _merged(spans: Iterable[dict]) -> np.ndarray:
    """Merge adjacent or overlapping spans into (start, end) rows. The input must be sorted."""
    boundaries: list[int] = []
    for span in spans:
        if not boundaries or span["start"] > boundaries[-1]:
            boundaries += span["start"], span["end"]
        boundaries[-1] = max(boundaries[-1], span["end"])
    return np.array(boundaries, np.int64).reshape(-1, 2)


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    words, results = WordSpans.of(batch["text"]), []
    for row, spans in enumerate(batch["spans"].to_pylist()):
        if not spans:
            results.append((None, 0, 0, []))
            continue
        repeated = _merged(spans)
        removed = _merged(span for span in spans if span["goes"])
        start, end = words.text_bounds[row : row + 2]
        text = words.data[start:end]
        word_starts = words.starts[slice(*words.bounds[row : row + 2])]
        byte_spans = np.append(word_starts, end)[removed] - start
        deduped_text = np.concatenate(np.split(text, byte_spans.ravel())[::2]).tobytes()
        char_spans = list(map(tuple, byte_to_char_offsets(text, byte_spans).tolist()))
        results.append(
            (deduped_text, np.diff(repeated).sum(), np.diff(removed).sum(), char_spans)
        )
    return list(map(list, zip(*results)))
