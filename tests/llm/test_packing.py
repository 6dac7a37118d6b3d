"""Tests that every token is packed once, without gaps, into a near-minimal number of sequences."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    crc32,
    reference_encode,
    generate_prose,
    with_clashing_columns,
)
from tests.support import values
from tillweek.llm.packing import assemble_sequences, pack_documents, place_pieces
from tillweek.llm.packing_plan import plan_sequences
from tillweek.llm.queries import BYTE_TOKENIZER, packed_pieces
from tillweek.llm.tokenizing import TokenizerFile

PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")


@pytest.fixture(scope="module")
def tokenizer(spark):
    return TokenizerFile.read(spark, BYTE_TOKENIZER)


def expected_pieces(texts_by_id, capacity):
    for doc_id, text in texts_by_id:
        token_ids = [*reference_encode(BYTE_TOKENIZER, text).ids, 2]
        for piece_index, end in enumerate(sorted(range(len(token_ids), 0, -capacity))):
            start = max(end - capacity, 0)
            yield doc_id, piece_index, start, end - start, crc32(token_ids[start:end])


def validate_sequence_lengths(packed_df, capacity):
    """Assert consecutive sequence ids and no gaps, overlaps or overflow; return the lengths."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in values(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 5) | st.integers(1, 10**12)))
def test_plan_preserves_piece_counts(counts):
    planned_counts = Counter()
    for lengths, num_sequences in plan_sequences(counts, 40):
        assert 0 < sum(lengths) <= 40 and num_sequences > 0
        for length in lengths:
            planned_counts[length] += num_sequences
    assert planned_counts == counts


def test_plan_fills_gaps_exactly_with_pairs_and_triples():
    # Plain best-fit packing starts with 51 + 27 and needs eleven sequences.
    plan = plan_sequences({51: 6, 27: 6, 26: 6, 23: 12}, 100)
    assert sorted(plan) == [((27, 27, 23, 23), 3), ((51, 26, 23), 6)]


def test_plan_does_not_exceed_available_pieces_per_length():
    assert sorted(plan_sequences({50: 3, 30: 1}, 100)) == [((50, 30), 1), ((50, 50), 1)]


def test_splits_long_documents_and_preserves_token_ids(spark, tokenizer, large_plans):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(60_000),
        *("a" + " a" * count for count in (61, 62, 63, 126)),
    ]
    packed_df = pack_documents(make_corpus(spark, texts), tokenizer, 64, 2)
    assert values(packed_df, *PIECE_COLUMNS) == list(
        expected_pieces(enumerate(texts), 64)
    )
    sequences = dict(values(assemble_sequences(packed_df), "sequence_id", "ids"))
    assert [
        len(token_bytes) // 2 for token_bytes in sequences.values()
    ] == validate_sequence_lengths(packed_df, 64)
    for piece in packed_df.collect():
        token_ids = np.frombuffer(sequences[piece.sequence_id], "<u2")[piece.offset :][
            : piece.length
        ]
        assert crc32(token_ids) == piece.ids_crc32


def test_handles_skewed_piece_lengths(spark, large_plans):
    lengths = [(3,)] * 6000 + [
        (random.Random(seed).randint(1, 10),) for seed in range(300)
    ]
    pieces_df = with_clashing_columns(
        spark.createDataFrame(lengths, "length int"), "offset", "row"
    )
    packed_df = place_pieces(pieces_df, 10)
    assert sum(validate_sequence_lengths(packed_df, 10)) == sum(
        length for (length,) in lengths
    )
    assert set(values(packed_df, "row")) == {"own row"}


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        place_pieces(spark.createDataFrame([(length,)], "length int"), 10)


def test_handles_null_ids_duplicates_column_collisions_and_empty_input(
    spark, tokenizer
):
    docs = with_clashing_columns(
        make_corpus(spark, ["a"] * 4, [None, None, 1, 1]), "length", "piece"
    )
    assert validate_sequence_lengths(pack_documents(docs, tokenizer, 4, 2), 4) == [4, 4]
    assert pack_documents(make_corpus(spark, []), tokenizer, 4, 2).isEmpty()


def test_sample_corpus_packing_is_lossless_and_near_optimal(
    spark, sample_dir, sample_texts
):
    packed_df = packed_pieces(spark, sample_dir)
    assert values(packed_df, *PIECE_COLUMNS) == list(
        expected_pieces(sample_texts.items(), 1024)
    )
    lengths = validate_sequence_lengths(packed_df, 1024)
    assert len(lengths) <= 1.005 * math.ceil(sum(lengths) / 1024)
