"""Tests that the tiled Jaccard join matches a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_definition,
    make_corpus,
    with_clashing_columns,
    generate_words,
)
from tests.support import values
from tillweek.llm.jaccard_join import drop_near_duplicates, link_near_duplicates
from tillweek.llm.queries import near_duplicate_components
from tillweek.llm.shingles import Tile, build_shingle_sets


def brute_force_components(texts, shingle_size=5, threshold_pct=75):
    tokenized = [re.findall(rb"\S+", (text or "").encode().lower()) for text in texts]
    offset_ranges = (
        range(max(len(words) - shingle_size + 1, 1)) if words else ()
        for words in tokenized
    )
    shingle_sets = [
        {tuple(words[i : i + shingle_size]) for i in offsets}
        for words, offsets in zip(tokenized, offset_ranges)
    ]
    labels = list(range(len(texts)))
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= threshold_pct * len(left | right):
            min_label, max_label = sorted((labels[left_id], labels[right_id]))
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label)
        for doc_id, label in enumerate(labels)
    ]


def generate_near_duplicates(rng, num_originals, num_copies):
    """Generate texts by editing earlier ones, producing transitive matches and near misses."""
    word_lists = [
        generate_words(rng.randint(3, 150), seed) for seed in range(num_originals)
    ]
    for i in range(num_copies):
        words = list(rng.choice(word_lists))
        for _ in range(rng.randint(0, 3)):
            start = rng.randrange(len(words) + 1)
            words[start : start + rng.randint(0, 6)] = generate_words(
                rng.randint(0, 6), f"edit{i % 9}"
            )
        word_lists.append(words)
    rng.shuffle(word_lists)
    return [" ".join(words) for words in word_lists]


@pytest.mark.parametrize(
    "size, percent, per_tile", [(5, 75, 256), (5, 75, 3), (2, 90, 4)]
)
def test_connected_components_match_brute_force(spark, size, percent, per_tile):
    texts = (
        generate_near_duplicates(random.Random(per_tile), 8, 350) + EDGE_CASE_TEXTS * 2
    )
    components_df = link_near_duplicates(
        make_corpus(spark, texts), size, percent, per_tile
    )
    expected = brute_force_components(texts, size, percent)
    assert values(components_df) == expected
    assert 30 < len({label for _, _, label in expected}) < 300


def test_handles_threshold_boundary_and_short_texts(spark, large_plans):
    at_threshold = generate_words(20, 1)
    below_threshold = generate_words(21, 2)
    texts = [
        " ".join(w)
        for w in (
            at_threshold,
            at_threshold[:16],
            below_threshold,
            below_threshold[:16],
        )
    ]
    texts += [
        "One  two",
        "one\ttwo\n",
        "one two three",
        "\u00c9",
        "\u00e9",
        " ",
        " ",
        None,
    ]
    assert values(link_near_duplicates(make_corpus(spark, texts))) == [
        *[(0, 16, 0), (1, 12, 0), (2, 17, 2), (3, 12, 3)],
        *[(4, 1, 4), (5, 1, 4), (6, 1, 6), (7, 1, 7), (8, 1, 8)],
        *[(9, 0, 9), (10, 0, 10), (11, 0, 11)],
    ]


def test_handles_large_components_shared_passages_and_long_texts(spark):
    base = generate_words(80, "base")
    passage = generate_words(60, "passage")
    long_doc = generate_words(150_000, "long")
    near_duplicates = [
        [*base[: n % 80], f"own{n}", *base[n % 80 + 1 :]] for n in range(900)
    ]
    overlapping_docs = [passage + generate_words(10 + n % 20, n) for n in range(900)]
    texts = [
        " ".join(words)
        for words in (
            *near_duplicates,
            *[base] * 300,
            *overlapping_docs,
            long_doc,
            long_doc[20_000:],
        )
    ]
    components = values(
        link_near_duplicates(make_corpus(spark, texts)), "doc_id", "component_id"
    )
    assert [label for _, label in components] == [0] * 1200 + [*range(1200, 2101), 2100]


def test_handles_null_ids_duplicate_ids_and_column_collisions(spark):
    text = " ".join(generate_words(40, 1))
    other_text = " ".join(generate_words(40, 2))
    texts = [
        text,
        f"{text} more",
        f"{text} more",
        other_text,
        other_text,
        "lone",
        None,
        None,
    ]
    docs = make_corpus(spark, texts, [None, 7, 7, None, None, 7, 9, 9])
    docs = with_clashing_columns(docs, "doc", "row", "count", "component_id")
    assert values(link_near_duplicates(docs)) == [
        *[(None, 36, None), (None, 36, None), (None, 36, 7)],
        *[(7, 1, 7), (7, 37, 7), (7, 37, 7), (9, 0, 9), (9, 0, 9)],
    ]
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert values(deduped_df, "doc_id", "text") == [
        *[(None, other_text), (7, "lone"), (7, f"{text} more")],
        *[(9, None), (9, None)],
    ]


def test_handles_empty_corpus(spark):
    assert link_near_duplicates(make_corpus(spark, [])).isEmpty()


def test_bitmaps_give_tight_upper_bound_on_overlap():
    texts = [text for text in generate_near_duplicates(random.Random(3), 2, 80) if text]
    shingles, offsets = build_shingle_sets(pa.array(texts), 5)
    tile = Tile(shingles, offsets)
    doc_indices = np.arange(len(texts))
    upper_bounds = np.array([tile.overlap_bounds(i, doc_indices) for i in doc_indices])
    exact_overlaps = np.array(
        [[tile.overlap(i, j) for j in doc_indices] for i in doc_indices]
    )
    assert (upper_bounds >= exact_overlaps).all()
    assert (upper_bounds - exact_overlaps).mean() < 0.25 * np.diff(offsets).mean()


def test_sample_corpus_matches_sql_definition(spark, sample_dir):
    assert_matches_definition(spark, near_duplicate_components, sample_dir)
