"""Document fingerprints for paragraph-level diffs between versions.

A fingerprint is a fixed-size sketch of a text's paragraph digests, stored as an invertible Bloom
lookup table (IBLT; Goodrich and Mitzenmacher, 2011). Subtracting two sketches cancels the shared
paragraphs, and decoding (peeling) the result recovers the symmetric difference of the digests. If
the difference exceeds the sketch's capacity, decoding fails and is retried with wider sketches.

A paragraph is a line stripped of leading and trailing whitespace. Blank lines, paragraph order and
duplicate paragraphs are ignored. Null text is treated as empty.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillweek.llm.arrays import (
    as_lists,
    to_struct_array,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from tillweek.llm.tasks import Columns, with_computed_columns, working_stages
from tillweek.llm.words import GOLDEN_RATIO_64, mix64
from tillweek.operators.joins import filter_known_keys
from tillweek.operators.layout import union_all
from tillweek.sources.scratch import stage

# Each digest hashes to one cell in each of three rows. A width of 8 decodes about 12 differences.
NUM_HASH_FUNCTIONS = 3
DEFAULT_WIDTH = 8

_CELL_DTYPE = np.dtype([("count", "<i4"), ("check", "<u4"), ("digest", "<u8")])
_SEEDS = np.arange(1, NUM_HASH_FUNCTIONS + 1, dtype=np.uint64) * GOLDEN_RATIO_64
_DIFF_SCHEMA = "removed array<long>, added array<long>, likeness double"


class _Digests(NamedTuple):
    """Paragraph digests, each with its text index and a sign (+1 to insert, -1 to subtract)."""

    text: np.ndarray
    digest: np.ndarray
    sign: np.ndarray

    def where(self, indexer: np.ndarray) -> _Digests:
        return _Digests(*(column[indexer] for column in self))

    def of_texts(self, texts: np.ndarray) -> _Digests:
        """Filter to the given text indices (sorted ascending) and reindex them from 0."""
        filtered = self.where(np.isin(self.text, texts))
        return filtered._replace(text=np.searchsorted(texts, filtered.text))


def hash_paragraphs(text: bytes | None) -> set[int]:
    """Return the unsigned 64-bit digest of each distinct paragraph in UTF-8 text."""
    paragraphs = filter(None, map(bytes.strip, (text or b"").split(b"\n")))
    return set(map(xxhash.xxh3_64_intdigest, paragraphs))


def fingerprint_texts(
    df: DataFrame, text: str = "text", width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Add ``fingerprint``, a Base64-encoded sketch of the ``text`` column with 3 x ``width`` cells.

    Null, empty and blank texts produce an empty sketch. All rows are preserved, including
    duplicates, and an existing ``fingerprint`` column is replaced. Texts are never truncated, and
    empty input returns no rows.
    """

    def process_batch(batch: pa.RecordBatch) -> Columns:
        return [
            _spelled(
                _build_sketches(_compute_digests(batch["text"]), batch.num_rows, width)
            )
        ]

    return with_computed_columns(
        df, process_batch, "fingerprint string", text=F.col(text)
    )


def compare_fingerprints(
    df: DataFrame, old: str, new: str, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Compare two columns of stored fingerprints of the given width, without the source texts.

    Adds ``removed``, ``added`` and ``likeness`` as defined in ``compare_versions``. All three are
    null if the difference exceeds the sketch's capacity. A null fingerprint represents empty text.
    """

    def parse_sketches(fingerprints: pa.Array) -> np.ndarray:
        empty = bytes(NUM_HASH_FUNCTIONS * width * _CELL_DTYPE.itemsize)
        cells = b"".join(
            b64decode(fp) if fp else empty for fp in fingerprints.to_pylist()
        )
        return np.frombuffer(cells, _CELL_DTYPE).reshape(
            len(fingerprints), NUM_HASH_FUNCTIONS, width
        )

    def process_batch(batch: pa.RecordBatch) -> Columns:
        old_sketches = parse_sketches(batch["old"])
        diff, is_decoded = _peel(_subtract(old_sketches, parse_sketches(batch["new"])))
        decoded_indices = pa.array(np.arange(batch.num_rows), mask=~is_decoded)
        diff_columns = _build_diff_columns(
            diff, old_sketches["count"][:, 0].sum(axis=1)
        )
        return [column.take(decoded_indices) for column in diff_columns.values()]

    return with_computed_columns(
        df, process_batch, _DIFF_SCHEMA, old=F.col(old), new=F.col(new)
    )


def compare_versions(
    df: DataFrame, text: str, versions: Sequence[str], width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Compare the ``text`` column with each text column in ``versions``.

    Adds ``fingerprint`` and a ``<version>_change`` struct per version. Each struct contains that
    version's ``fingerprint``, the sorted digests of the ``removed`` and ``added`` paragraphs,
    ``likeness`` (Jaccard similarity of the paragraph sets; 1 if both are empty) and the ``width``
    at which decoding succeeded.

    All rows are preserved, including duplicates, and existing columns with these names are
    replaced. Null text is treated as empty. Texts are never truncated, and empty input returns no
    rows.
    """

    def process_batch(batch: pa.RecordBatch) -> Columns:
        num_rows = batch.num_rows
        old, *version_digests = map(_compute_digests, batch.columns)
        columns = [_spelled(_build_sketches(old, num_rows, width))]
        for new in version_digests:
            diff, widths = _reconcile(old, new, num_rows, width)
            diff_columns = _build_diff_columns(
                diff, np.bincount(old.text, minlength=num_rows)
            )
            fingerprint = _spelled(_build_sketches(new, num_rows, width))
            columns.append(
                to_struct_array(fingerprint=fingerprint, **diff_columns, width=widths)
            )
        return columns

    ddl = f"struct<fingerprint string, {_DIFF_SCHEMA}, width int>"
    schema = ", ".join(
        ["fingerprint string", *(f"`{name}_change` {ddl}" for name in versions)]
    )
    inputs = {f"text_{i}": F.col(name) for i, name in enumerate([text, *versions])}
    return with_computed_columns(df, process_batch, schema, **inputs)


def compare_snapshots(
    old: DataFrame, new: DataFrame, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Diff two corpora, returning ``removed``, ``added``, ``likeness`` and ``width`` by ``doc_id``.

    The join carries fingerprints instead of full texts. Only documents that fail to decode are
    reread and fingerprinted again at eight times the width. A document missing from one snapshot
    is treated as empty there. Rows with a null ID are ignored, and duplicate IDs are deduplicated
    by keeping the row with the highest text hash.
    """
    sides, results = {
        "old": old.select("doc_id", "text"),
        "new": new.select("doc_id", "text"),
    }, []
    with working_stages(old.sparkSession) as stages:
        while True:
            old_df, new_df = (
                _fingerprint_by_doc_id(df, name, width) for name, df in sides.items()
            )
            pairs_df = compare_fingerprints(
                old_df.join(new_df, "doc_id", "full"), *sides, width
            )
            diff_df = stage(pairs_df.drop(*sides).withColumn("width", F.lit(width)))
            results.append(diff_df.where(F.col("likeness").isNotNull()))
            retry_df = diff_df.where(F.col("likeness").isNull())
            if retry_df.isEmpty():
                return stages.keep(stage(union_all(results)))
            sides = {
                n: stage(filter_known_keys(df, retry_df, "doc_id"))
                for n, df in sides.items()
            }
            width *= 8


def _fingerprint_by_doc_id(
    documents: DataFrame, output_col: str, width: int
) -> DataFrame:
    df = fingerprint_texts(documents.where(F.col("doc_id").isNotNull()), width=width)
    return df.groupBy("doc_id").agg(
        F.max_by("fingerprint", F.xxhash64("text")).alias(output_col)
    )


def _compute_digests(texts: pa.Array) -> _Digests:
    hash_sets = [
        hash_paragraphs(text) for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    digests = np.array([digest for hashes in hash_sets for digest in hashes], np.uint64)
    text_indices = offsets_to_row_indices(
        lengths_to_offsets([len(hashes) for hashes in hash_sets])
    )
    return _Digests(text_indices, digests, np.ones(len(digests), np.int32))


def _concat_digests(parts: Sequence[_Digests]) -> _Digests:
    return _Digests(*map(np.concatenate, zip(*parts)))


def _checksum(digests: np.ndarray) -> np.ndarray:
    return mix64(~digests).astype(np.uint32)


def _insert_digests(sketches: np.ndarray, entries: _Digests) -> None:
    checksums = _checksum(entries.digest)
    for row, seed in enumerate(_SEEDS):
        cell_indices = (
            entries.text,
            row,
            mix64(entries.digest + seed) % sketches.shape[2],
        )
        np.add.at(sketches["count"], cell_indices, entries.sign)
        np.bitwise_xor.at(sketches["check"], cell_indices, checksums)
        np.bitwise_xor.at(sketches["digest"], cell_indices, entries.digest)


def _build_sketches(entries: _Digests, texts: int, width: int) -> np.ndarray:
    sketches = np.zeros((texts, NUM_HASH_FUNCTIONS, width), _CELL_DTYPE)
    _insert_digests(sketches, entries)
    return sketches


def _spelled(sketches: np.ndarray) -> pa.Array:
    return pa.array([b64encode(sketch.tobytes()) for sketch in sketches], pa.string())


def _subtract(old: np.ndarray, new: np.ndarray) -> np.ndarray:
    difference = old.copy()
    difference["count"] -= new["count"]
    difference["check"] ^= new["check"]
    difference["digest"] ^= new["digest"]
    return difference


def _peel(sketches: np.ndarray) -> tuple[_Digests, np.ndarray]:
    """Decode sketches in place by peeling pure (single-digest) cells until none remain.

    Returns the digests from fully decoded sketches and a boolean mask of those sketches.
    """
    peeled: list[_Digests] = []
    active = np.arange(len(sketches))
    for _ in range(NUM_HASH_FUNCTIONS * sketches.shape[2]):
        for row in range(NUM_HASH_FUNCTIONS):
            cells = sketches[active, row]
            is_pure = (abs(cells["count"]) == 1) & (
                cells["check"] == _checksum(cells["digest"])
            )
            text_indices = active[np.nonzero(is_pure)[0]]
            peeled.append(
                _Digests(
                    text_indices, cells["digest"][is_pure], cells["count"][is_pure]
                )
            )
            _insert_digests(sketches, peeled[-1]._replace(sign=-peeled[-1].sign))
        active = np.unique(_concat_digests(peeled[-NUM_HASH_FUNCTIONS:]).text)
        if not len(active):
            break
    is_decoded = ~sketches.view(np.uint64).any(axis=(1, 2))
    recovered = _concat_digests(peeled)
    return recovered.where(is_decoded[recovered.text]), is_decoded


def _reconcile(
    old: _Digests, new: _Digests, texts: int, width: int
) -> tuple[_Digests, np.ndarray]:
    """Return the differing digests for each text pair and the width at which it was decoded."""
    diffs, widths, pending = [], np.zeros(texts, np.int32), np.arange(texts)
    while len(pending):
        sides = (side.of_texts(pending) for side in (old, new))
        old_sketches, new_sketches = (
            _build_sketches(side, len(pending), width) for side in sides
        )
        diff, is_decoded = _peel(_subtract(old_sketches, new_sketches))
        diffs.append(diff._replace(text=pending[diff.text]))
        widths[pending] = width
        pending, width = pending[~is_decoded], width * 2
    return _concat_digests(diffs), widths


def _build_diff_columns(diff: _Digests, old_sizes: np.ndarray) -> dict[str, pa.Array]:
    diff = diff.where(np.lexsort([diff.digest.view(np.int64), diff.text]))
    sides = {"removed": diff.where(diff.sign > 0)}
    sides["added"] = diff.where(diff.sign < 0)
    counts = {
        n: np.bincount(side.text, minlength=len(old_sizes)) for n, side in sides.items()
    }
    union = old_sizes + counts["added"]
    jaccard = np.where(
        union > 0, (old_sizes - counts["removed"]) / np.maximum(union, 1), 1.0
    )
    lists = {
        n: as_lists(sides[n].digest.view(np.int64), lengths_to_offsets(counts[n]))
        for n in sides
    }
    return lists | {"likeness": pa.array(jaccard)}
