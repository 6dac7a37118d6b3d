"""Round-trip tests for token files and their indexes."""

from itertools import accumulate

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
from tillweek.llm.elias_fano import EliasFano
from tillweek.llm.queries import WORD_TOKENIZER, token_file_checksums
from tillweek.llm.token_files import read_token_files, write_token_files
from tillweek.llm.tokenizing import TokenizerFile


@pytest.fixture(scope="module")
def tokenizer(spark):
    return TokenizerFile.read(spark, WORD_TOKENIZER)


def expected_layout(texts_by_id):
    sequences = [
        [*reference_encode(WORD_TOKENIZER, text).ids, 1]
        for text in texts_by_id.values()
    ]
    return list(
        zip(
            texts_by_id,
            accumulate(map(len, sequences), initial=0),
            map(len, sequences),
            sequences,
        )
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9)))
def test_elias_fano_round_trips_sorted_values(numbers):
    encoded = EliasFano.encode(np.array(sorted(numbers), np.uint64))
    assert list(EliasFano.from_bytes(encoded.to_bytes())) == sorted(numbers)


def test_elias_fano_selects_across_samples_in_near_optimal_space():
    offsets = np.random.default_rng(4).geometric(1 / 1000, 5000).cumsum()
    encoded = EliasFano.encode(offsets)
    for start, stop in [(0, 5000), (255, 257), (256, 512), (1000, 1000), (4999, 5000)]:
        assert encoded.select(start, stop).tolist() == offsets[start:stop].tolist()
    assert 8 * len(encoded.to_bytes()) / 5000 < np.log2(1000) + 2.25
    with pytest.raises(ValueError, match="ascending"):
        EliasFano.encode([2, 1])


def test_documents_round_trip_in_doc_id_order(spark, tokenizer, tmp_path, large_plans):
    texts = [*EDGE_CASE_TEXTS, *(generate_prose(n % 30, n) for n in range(700))]
    ids = [-(2**63), *range(-5, 3 * len(texts) - 11, 3), 2**63 - 1]
    output_dir = f"{tmp_path}/a folder"
    manifest = write_token_files(
        make_corpus(spark, texts[::-1], ids[::-1]), output_dir, tokenizer, 1
    )
    expected = expected_layout(dict(zip(ids, texts, strict=True)))
    assert manifest.count() > 3
    assert values(read_token_files(spark, output_dir)) == expected
    expected_in_range = [row for row in expected if 299 <= row[0] <= 1000]
    assert (
        values(read_token_files(spark, output_dir, doc_ids=(299, 1000)))
        == expected_in_range
    )


def test_very_long_texts_are_written_to_multiple_memory_mappable_shards(
    spark, tokenizer, tmp_path
):
    text = generate_prose(200_000)
    manifest = write_token_files(
        make_corpus(spark, [text] * 3), tmp_path, tokenizer, 1, shard_tokens=9
    )
    ((_, _, length, ids),) = expected_layout({0: text})
    assert values(manifest, "start", "n_tokens") == [
        (n * length, length) for n in range(3)
    ]
    assert (
        np.memmap(tmp_path / manifest.first().file, "<u2", "r", shape=length).tolist()
        == ids
    )


def test_many_empty_texts_are_written_to_multiple_shards(spark, tokenizer, tmp_path):
    df = spark.range(200_000).selectExpr("id doc_id", "'' text")
    manifest = write_token_files(df, tmp_path, tokenizer, 1, shard_documents=100)
    batch_size = int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"))
    assert max(values(manifest, "n_tokens")) < 100 + batch_size
    assert read_token_files(spark, tmp_path).where("start = doc_id").count() == 200_000


def test_handles_null_and_duplicate_doc_ids_wide_token_ids_and_clashing_columns(
    spark, tokenizer, tmp_path
):
    df = with_clashing_columns(
        make_corpus(spark, [None] * 4, [None, 5, 5, 2]), "start", "origin"
    )
    write_token_files(df, tmp_path, tokenizer, 70_000)
    actual = values(read_token_files(spark, tmp_path), "start", "doc_id", "ids")
    assert actual == [
        (start, doc_id, [70_000]) for start, doc_id in enumerate([2, 5, 5, None])
    ]


def test_failed_write_preserves_files_and_empty_write_replaces_them(
    spark, tokenizer, tmp_path
):
    write_token_files(make_corpus(spark, ["old"]), tmp_path, tokenizer, 1)
    failing_df = spark.range(2).selectExpr(
        "id doc_id", "string(raise_error('made to fail')) text"
    )
    with pytest.raises(Exception, match="made to fail"):
        write_token_files(failing_df, tmp_path, tokenizer, 1)
    assert values(read_token_files(spark, tmp_path)) == expected_layout({0: "old"})
    write_token_files(make_corpus(spark, []), tmp_path, tokenizer, 1)
    assert read_token_files(spark, tmp_path).isEmpty()


def test_rejects_truncated_file(spark, tokenizer, tmp_path):
    file = (
        tmp_path
        / write_token_files(make_corpus(spark, ["a"]), tmp_path, tokenizer, 1)
        .first()
        .file
    )
    # Simulate corruption by dropping the last byte.
    file.write_bytes(file.read_bytes()[:-1])
    with pytest.raises(Exception, match="not a complete token file"):
        read_token_files(spark, tmp_path).collect()


def test_sample_corpus_checksums_match_reference(spark, sample_dir, sample_texts):
    expected = [
        (*index_entry, crc32(ids))
        for *index_entry, ids in expected_layout(sample_texts)
    ]
    assert values(token_file_checksums(spark, sample_dir)) == expected
