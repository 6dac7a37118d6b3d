"""Tests that diffs decoded from fingerprints match plain set differences."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.support import make_corpus, with_clashing_columns, generate_words
from tests.support import values
from tillweek.llm.fingerprints import (
    DEFAULT_WIDTH,
    compare_fingerprints,
    compare_snapshots,
    compare_versions,
    fingerprint_texts,
    hash_paragraphs,
)


def make_versions_df(spark, pairs):
    rows = [(doc_id, *pair) for doc_id, pair in enumerate(pairs)]
    return spark.createDataFrame(rows, "doc_id long, text string, new string")


def collect_version_diffs(spark, pairs):
    return (
        compare_versions(make_versions_df(spark, pairs), "text", ["new"])
        .orderBy("doc_id")
        .collect()
    )


def signed_digests(text):
    return {
        (digest + 2**63) % 2**64 - 2**63 for digest in hash_paragraphs(text.encode())
    }


def test_recovers_changed_paragraphs_for_any_diff_size(spark):
    rng = random.Random(2)
    pairs = [
        [
            "\n".join(rng.sample(generate_words(size, 0), rng.randint(1, size)))
            for _ in range(2)
        ]
        for size in [*range(1, 120), 20_000]
    ]
    diffs = collect_version_diffs(spark, pairs)
    for (old, new), row in zip(
        (map(signed_digests, pair) for pair in pairs), diffs, strict=True
    ):
        assert row.new_change.removed == sorted(old - new)
        assert row.new_change.added == sorted(new - old)
        assert row.new_change.likeness == pytest.approx(len(old & new) / len(old | new))
    assert diffs[-1].new_change.width > 100 * DEFAULT_WIDTH


def test_small_edit_to_long_text_uses_default_width(spark):
    lines = generate_words(20_000, 0)
    (row,) = collect_version_diffs(
        spark, [("\n".join(lines), "\n".join([*lines[1:], "a new end"]))]
    )
    change = row.new_change
    assert (change.width, len(change.removed), len(change.added)) == (
        DEFAULT_WIDTH,
        1,
        1,
    )
    assert len(row.fingerprint) == len(change.fingerprint) == 512


def test_equivalent_texts_have_identical_fingerprints(spark):
    equivalent_pairs = [
        (None, ""),
        (None, None),
        ("", " \n\n"),
        ("a\nb", " b\r\n\na\na"),
        ("x" * 10**6,) * 2,
    ]
    for row in collect_version_diffs(spark, equivalent_pairs):
        assert (row.new_change.fingerprint, row.new_change.likeness) == (
            row.fingerprint,
            1,
        )
    assert [
        row.new_change.likeness
        for row in collect_version_diffs(spark, [(None, "a"), ("a", "A")])
    ] == [0, 0]


def test_compares_stored_fingerprints_without_source_text(spark):
    pairs = [
        ("a\nb\nc", "a\nb\nd"),
        ("a", "\n".join(generate_words(200, 0))),
        ("a", None),
    ]
    old_df = fingerprint_texts(make_versions_df(spark, pairs)).withColumnRenamed(
        "fingerprint", "old"
    )
    new_fingerprint = F.when(F.col("new").isNotNull(), F.col("fingerprint")).alias(
        "new"
    )
    fingerprints_df = fingerprint_texts(old_df, "new").select(
        "doc_id", "old", new_fingerprint
    )
    diff_df = compare_fingerprints(fingerprints_df, "old", "new")
    assert values(diff_df, "doc_id", "likeness") == [(0, 0.5), (1, None), (2, 0)]


def test_snapshot_comparison_retries_only_large_diffs(spark):
    long_text = "\n".join(generate_words(600, 0))
    old_df = make_corpus(
        spark, ["a\nb", "a\nb", long_text, "gone", None, "no id"], [1, 1, 2, 3, 5, None]
    )
    new_df = make_corpus(
        spark, ["a", "\n".join(generate_words(300, 0)), "new", ""], [1, 2, 4, 5]
    )
    diff_df = compare_snapshots(with_clashing_columns(old_df, "old", "width"), new_df)
    assert values(
        diff_df, "doc_id", F.size("removed"), F.size("added"), "likeness", "width"
    ) == [
        (1, 1, 0, 0.5, 8),
        (2, 300, 0, 0.5, 512),
        (3, 1, 0, 0, 8),
        (4, 0, 1, 0, 8),
        (5, 0, 0, 1, 8),
    ]
    assert compare_snapshots(old_df.limit(0), new_df.limit(0)).isEmpty()


def test_handles_duplicates_column_collisions_and_empty_input(spark):
    versions_df = make_versions_df(spark, [("a\nb", "a")] * 2).withColumn(
        "doc_id", F.lit(None)
    )
    versions_df = with_clashing_columns(
        versions_df, "fingerprint", "new_change", "text_0"
    )
    diff_df = compare_versions(versions_df, "text", ["new"])
    assert values(diff_df, "new_change.likeness", "text_0") == [(0.5, "own text_0")] * 2
    assert collect_version_diffs(spark, []) == []
