"""Language identification with error-correcting output codes.

Each language has a binary codeword. For each bit, a naive Bayes classifier on hashed byte n-grams
separates the languages that have it set from those that do not. A text is assigned the language
whose codeword is nearest to the classifiers' margins, which tolerates a few bit errors. Distance is
an exponential loss with each bit weighted by its reliability for that language (Escalera, Pujol and
Radeva, "On the Decoding Process in Ternary Error-Correcting Output Codes", 2010).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillweek.llm.arrays import (
    as_lists,
    lengths_to_offsets,
    flatten_bytes,
    offsets_to_row_indices,
    find_run_starts,
)
from tillweek.llm.tasks import (
    Columns,
    map_slices,
    with_computed_columns,
    working_stages,
)
from tillweek.llm.words import is_ascii_letter, lower_ascii
from tillweek.sources.scratch import stage

UNDETERMINED = "und"
TRAINING_DOCUMENTS_PER_LANGUAGE = 5000
MIN_SCORE = 0.1

# Together these limit the broadcast model to 45 MB.
MAX_LANGUAGES = 256
FEATURE_BITS = 17

# Odd hash multiplier for each n-gram length in bytes.
_GRAM_MULTIPLIERS = {2: 0x9E3779B1, 3: 0x85EBCA77, 4: 0xC2B2AE3D}
_LONGEST_GRAM = max(_GRAM_MULTIPLIERS)
_LARGEST_EXHAUSTIVE_CODE = 5
_SMOOTHING = 0.05 / 2**FEATURE_BITS
_LARGEST_MARGIN = 2.0

# Text length at which margins are halved, so that very short texts get low scores.
_HALF_CONFIDENCE_BYTES = 12

# Features use about 50x the memory of their text, so long texts are read in chunks of this size.
_PIECE_BYTES = 2**18


@dataclass(frozen=True)
class LanguageModel:
    """Model parameters fitted by ``train_language_model``.

    Attributes:
        languages: Sorted language names.
        codewords: +1 or -1 for each language and bit.
        log_ratios: For each bit and feature, the log-likelihood ratio (evidence) for a set bit.
        thresholds: For each bit, the decision threshold on the mean evidence.
        scales: For each bit, the distance from its threshold that corresponds to a margin of 1.
        loss_weights: For each language, the weight of each bit in its loss.
    """

    languages: list[str]
    codewords: np.ndarray
    log_ratios: np.ndarray
    thresholds: np.ndarray
    scales: np.ndarray
    loss_weights: np.ndarray

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's nearest language index and score (1 - best loss / second-best loss)."""
        if len(self.languages) < 2:
            return np.zeros(len(margins), int), np.full(
                len(margins), float(len(self.languages))
            )
        margins = np.clip(margins, -_LARGEST_MARGIN, _LARGEST_MARGIN)
        pairs = zip(self.codewords, self.loss_weights)
        losses = np.stack(
            [(np.exp(-code * margins) * weights).sum(axis=1) for code, weights in pairs]
        )
        best_loss, second_loss = np.partition(losses, 1, axis=0)[:2]
        return losses.argmin(axis=0), 1 - best_loss / second_loss


def train_language_model(
    labelled_df: DataFrame,
    documents_per_language: int = TRAINING_DOCUMENTS_PER_LANGUAGE,
) -> LanguageModel:
    """Train a model on the full ``text`` and ``lang`` of a bounded sample of ``labelled_df``.

    Up to ``documents_per_language`` documents are sampled by a hash of ``doc_id`` and text.
    Duplicate rows count once, and rows with a null ``lang`` or no letters are excluded.

    Raises:
        ValueError: If there are more than ``MAX_LANGUAGES`` languages.
    """
    with working_stages(labelled_df.sparkSession):
        sample = _sample_per_language(labelled_df, documents_per_language)
        languages = sorted(
            name for (name,) in sample.select("lang").distinct().collect()
        )
        codewords = make_codewords(len(languages))
        if len(languages) < 2:
            empty = np.zeros(0)
            return LanguageModel(languages, codewords, empty, empty, empty, codewords)
        language_index = F.array_position(F.lit(languages), F.col("lang")) - 1
        sample = sample.select(language_index.alias("language"), "text")
        frequencies = _feature_shares(sample, len(languages))
        class_weights = (
            mask / mask.sum(axis=0) for mask in (codewords > 0, codewords < 0)
        )
        pos_probs, neg_probs = (weights.T @ frequencies for weights in class_weights)
        log_ratios = np.log((pos_probs + _SMOOTHING) / (neg_probs + _SMOOTHING)).astype(
            "f4"
        )
        quantiles = _evidence_quantiles(sample, log_ratios, len(languages))
    return LanguageModel(
        languages, codewords, log_ratios, *_calibrate(codewords, quantiles)
    )


def identify_languages(
    df: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``ambiguous`` and ``rejected``, based only on ``text``.

    The score ranges from 0, where two codewords are equally near, towards 1. A text is ambiguous if
    its score is below ``min_score``; ties are broken alphabetically. Null texts and texts without
    letters get ``und`` and score 0. These and ambiguous texts are marked as rejected.

    A single-language model predicts that language with score 1. A model with no languages predicts
    ``und`` with score 0 and rejects only texts without letters. All rows are kept, including
    duplicates, and existing columns with the four output names are overwritten. Texts are never
    truncated, and empty input returns no rows.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    def predict_batch(batch: pa.RecordBatch) -> Columns:
        local_model = broadcast_model.value
        texts = batch["text"]
        evidence, sizes = _mean_evidence(texts, local_model.log_ratios)
        confidence = sizes / (sizes + _HALF_CONFIDENCE_BYTES)
        margins = (evidence - local_model.thresholds) / local_model.scales
        nearest, scores = local_model.decode(margins * confidence[:, None])
        has_letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False)
        has_letters = has_letters.to_numpy(zero_copy_only=False)
        labels = pa.array([*local_model.languages, UNDETERMINED])
        ambiguous = has_letters & (scores < min_score) & bool(local_model.languages)
        predicted = labels.take(
            np.where(has_letters, nearest, len(local_model.languages))
        )
        return predicted, scores * has_letters, ambiguous, ambiguous | ~has_letters

    schema = "lang_pred string, score double, ambiguous boolean, rejected boolean"
    return with_computed_columns(
        df, predict_batch, schema, text=F.col("text").cast("string")
    )


def make_codewords(languages: int) -> np.ndarray:
    """Build +1/-1 codewords: exhaustive for a few languages, otherwise seeded balanced splits."""
    if languages <= _LARGEST_EXHAUSTIVE_CODE:
        splits = np.arange(1, 2 ** max(languages - 1, 0))
        return 2.0 * (splits >> np.arange(languages)[:, None] & 1) - 1
    rng = np.random.default_rng(0)
    num_bits = math.ceil(10 * math.log2(languages))
    balanced_code = np.tile(np.resize([1.0, -1.0], languages)[:, None], num_bits)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(100))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(languages, 1)].max(),
    )


def _sample_per_language(labelled_df: DataFrame, max_documents: int) -> DataFrame:
    """Sample each language by hash, prefiltering before the shuffle so few extra rows are ranked."""
    df = labelled_df.where(F.col("lang").isNotNull()).select(
        "doc_id", F.col("lang").cast("string"), F.col("text").cast("string")
    )
    doc_count = F.approx_count_distinct("doc_id") + F.count_if(F.col("doc_id").isNull())
    language_counts = df.groupBy("lang").agg(doc_count).take(MAX_LANGUAGES + 1)
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages")
    fractions = F.map_from_arrays(
        F.lit([name for name, _ in language_counts]).cast("array<string>"),
        F.lit([1.25 * max_documents / count for _, count in language_counts]).cast(
            "array<double>"
        ),
    )
    hashed = df.withColumn(
        "lot", F.pmod(F.xxhash64("doc_id", "text"), F.lit(2**53)) / 2**53
    )
    window = Window.partitionBy("lang").orderBy("lot")
    prefiltered = hashed.where(
        (F.col("lot") < fractions[F.col("lang")]) & F.col("text").rlike(r"\p{L}")
    )
    distinct = stage(prefiltered.select("lang", "lot", "text").distinct())
    ranked = distinct.select("lang", "lot", F.row_number().over(window).alias("rank"))
    cutoffs = (
        ranked.where(F.col("rank") <= max_documents)
        .groupBy("lang")
        .agg(F.max("lot").alias("last"))
    )
    return distinct.join(F.broadcast(cutoffs), "lang").where(
        F.col("lot") <= F.col("last")
    )


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return bytes and offsets, with A-Z lowercased and ASCII non-letter runs collapsed to NUL."""
    data, offsets = flatten_bytes(texts)
    in_word = is_ascii_letter(data) | (data > 127)
    after_word = np.concatenate([[False], in_word])
    after_word[offsets] = False
    keep_mask = in_word | after_word[:-1]
    dropped_before = np.searchsorted(np.flatnonzero(~keep_mask), offsets)
    return (lower_ascii(data) * in_word)[keep_mask], offsets - dropped_before


def _extract_features(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
    """Yield row indices, chunk offsets and per-byte hashed n-grams for each batch of chunks.

    Long texts are chunked at fixed offsets from their own start, so their sums do not depend on
    adjacent texts and no batch holds two chunks of one text. N-grams span these chunk boundaries.
    """
    data, offsets = _normalize_texts(texts)
    padded = np.concatenate([data, np.zeros(_LONGEST_GRAM, np.uint8)])
    first_chunks = lengths_to_offsets(-(-np.diff(offsets) // _PIECE_BYTES))
    chunk_rows = offsets_to_row_indices(first_chunks)
    starts = offsets[chunk_rows] + _PIECE_BYTES * (
        np.arange(len(chunk_rows)) - first_chunks[chunk_rows]
    )
    chunk_offsets = np.append(starts, len(data))
    for first, stop in pairwise(
        [*find_run_starts(starts // _PIECE_BYTES), len(starts)]
    ):
        rows = chunk_rows[first:stop]
        batch_offsets = chunk_offsets[first : stop + 1] - starts[first]
        ngrams = np.ndarray(
            batch_offsets[-1], "<u4", padded, starts[first], strides=(1,)
        ).copy()
        for remaining in range(1, _LONGEST_GRAM):
            tail_starts = offsets[rows + 1] - starts[first] - remaining
            ngrams[
                tail_starts[
                    (tail_starts >= batch_offsets[:-1])
                    & (tail_starts < batch_offsets[1:])
                ]
            ] &= (256**remaining - 1)
        hashed = (
            (ngrams & 256**n - 1) * np.uint32(multiplier)
            for n, multiplier in _GRAM_MULTIPLIERS.items()
        )
        yield rows, batch_offsets, [
            (hashes >> 32 - FEATURE_BITS).astype(np.intp) for hashes in hashed
        ]


def _mean_evidence(
    texts: pa.Array, log_ratios: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the evidence per byte for each text and bit, and each text's normalized byte length."""
    sums = np.zeros((len(texts), len(log_ratios)))
    sizes = np.zeros(len(texts), np.int64)
    for rows, offsets, features in _extract_features(texts):
        sizes[rows] += np.diff(offsets)
        for bit, ratios in enumerate(log_ratios):
            for ngrams in features:
                sums[rows, bit] += np.add.reduceat(
                    ratios.take(ngrams, mode="wrap"), offsets[:-1]
                )
    return sums / np.maximum(sizes, 1)[:, None], sizes


def _feature_shares(sample: DataFrame, languages: int) -> np.ndarray:
    """Return the relative frequency of each n-gram feature per language."""

    def count_features(batch: pa.RecordBatch) -> Iterator[Columns]:
        base_indices = batch["language"].to_numpy() << FEATURE_BITS
        for rows, offsets, features in _extract_features(batch["text"]):
            yield np.unique(
                base_indices[rows].repeat(np.diff(offsets)) + features,
                return_counts=True,
            )

    partial_counts = map_slices(sample, count_features, "cell long, grams long")
    totals = partial_counts.groupBy("cell").agg(F.sum("grams").alias("grams")).toArrow()
    counts = np.zeros((languages, 2**FEATURE_BITS))
    counts.flat[totals["cell"].to_numpy()] = totals["grams"].to_numpy()
    return counts / counts.sum(axis=1, keepdims=True)


def _evidence_quantiles(
    sample: DataFrame, log_ratios: np.ndarray, languages: int
) -> np.ndarray:
    """Return percentiles 0 to 100 of the training texts' evidence for each language and bit."""
    broadcast_ratios = sample.sparkSession.sparkContext.broadcast(log_ratios)
    num_bits = len(log_ratios)

    def compute_evidence(batch: pa.RecordBatch) -> Columns:
        evidence, _ = _mean_evidence(batch["text"], broadcast_ratios.value)
        return [as_lists(evidence.ravel(), np.arange(batch.num_rows + 1) * num_bits)]

    quantile_rows = (
        with_computed_columns(
            sample, compute_evidence, "evidence array<double>", text=F.col("text")
        )
        .select("language", F.posexplode("evidence").alias("bit", "evidence"))
        .groupBy("language", "bit")
        .agg(F.percentile("evidence", [percent / 100 for percent in range(101)]))
        .collect()
    )
    return np.reshape(
        [percentiles for _, _, percentiles in sorted(quantile_rows)],
        (languages, num_bits, -1),
    )


def _calibrate(codewords: np.ndarray, quantiles: np.ndarray) -> tuple[np.ndarray, ...]:
    """Set thresholds between the closest opposite-class languages and weight bits by accuracy."""
    medians = np.median(quantiles, axis=2)
    min_positive = np.where(codewords > 0, medians, np.inf).min(axis=0)
    max_negative = np.where(codewords < 0, medians, -np.inf).max(axis=0)
    thresholds = (min_positive + max_negative) / 2
    scales = (
        np.maximum((min_positive - max_negative) / 2, medians.std(axis=0) / 4) + 1e-6
    )
    is_correct = (quantiles - thresholds[:, None]) * codewords[:, :, None] > 0
    accuracy = (is_correct.sum(axis=2) + 1) / (is_correct.shape[2] + 2)
    return thresholds, scales, accuracy / accuracy.sum(axis=1, keepdims=True)
