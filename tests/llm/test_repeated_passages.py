"""Tests for sparse suffix array passage deduplication against a brute-force n-gram lookup."""

import random
import re
from collections import defaultdict
from itertools import groupby

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    with_clashing_columns,
    generate_words,
)
from tests.support import values
from tillweek.llm.queries import deduplicated_texts
from tillweek.llm.repeated_passages import remove_repeated_passages


def brute_force_remove_passages(texts, size):
    """Return the deduplicated text, removed word count and removed spans for each text in order."""
    seen, results = set(), []
    for text in texts:
        matches = list(re.finditer(r"[^\x20\x09-\x0D]+", text or ""))
        starts = [*(match.start() for match in matches), len(text or "")]
        words = [match[0] for match in matches]
        ngrams = [tuple(words[i : i + size]) for i in range(len(matches) - size + 1)]
        removed = {
            i + n
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for n in range(size)
        }
        seen.update(ngrams)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(matches)), removed.__contains__)
            if is_removed
        ]
        spans = [(starts[run[0]], starts[run[-1] + 1]) for run in runs]
        for start, end in reversed(spans):
            text = text[:start] + text[end:]
        results.append((text, len(removed), spans))
    return results


def count_shared_words(texts, size):
    """Return each text's index and its number of words in n-grams shared with another text."""
    word_lists = [(text or "").encode().split() for text in texts]
    docs_by_ngram = defaultdict(set)
    doc_ngrams = [
        list(zip(*(words[offset:] for offset in range(size)))) for words in word_lists
    ]
    for doc_id, ngrams in enumerate(doc_ngrams):
        for ngram in ngrams:
            docs_by_ngram[ngram].add(doc_id)
    shared = (
        [i for i, ngram in enumerate(ngrams) if len(docs_by_ngram[ngram]) > 1]
        for ngrams in doc_ngrams
    )
    return list(
        enumerate(
            len({i + n for i in starts for n in range(size)}) for starts in shared
        )
    )


def collect_removal_results(df):
    rows = df.orderBy("doc_id").collect()
    return [
        (row.text, row.removed_words, list(map(tuple, row.removed_spans)))
        for row in rows
    ]


def test_removes_only_repeats_of_at_least_fifty_words(spark):
    passage = generate_words(50, "p")
    texts = [
        " ".join(["first", *passage]),
        "caf\u00e9 " + "\n".join(passage) + "  end",
        " ".join(["other", *passage[1:], "close"]),
        " ".join(generate_words(60, "twice") * 2),
    ]
    assert collect_removal_results(
        remove_repeated_passages(make_corpus(spark, texts))
    ) == [
        (texts[0], 0, []),
        ("caf\u00e9 end", 50, [(5, len(texts[1]) - 3)]),
        (texts[2], 0, []),
        (texts[3], 0, []),
    ]


@pytest.mark.parametrize("size, slice_size", [(12, 256), (12, 3), (1, 256)])
def test_overlapping_repeats_with_two_word_vocabulary(
    spark, large_plans, size, slice_size
):
    rng = random.Random(size)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 45))) for _ in range(80)]
    texts += ["a " * 300, "a " * 13, *EDGE_CASE_TEXTS]
    result_df = remove_repeated_passages(make_corpus(spark, texts), size, slice_size)
    assert collect_removal_results(result_df) == brute_force_remove_passages(
        texts, size
    )
    assert values(result_df, "doc_id", "repeated_words") == count_shared_words(
        texts, size
    )


def test_keeps_common_passage_only_in_first_document(spark):
    texts = [
        " ".join(
            [
                *generate_words(n % 7, n),
                *generate_words(55, "p"),
                *generate_words(9, -n),
            ]
        )
        for n in range(1, 700)
    ]
    result_df = remove_repeated_passages(make_corpus(spark, texts), slice_size=16)
    assert collect_removal_results(result_df) == brute_force_remove_passages(texts, 50)
    assert values(result_df.where("removed_words = 0"), "doc_id") == [0]


def test_removes_repeat_at_end_of_very_long_text(spark):
    words = generate_words(300_000, "long")
    result_df = remove_repeated_passages(
        make_corpus(spark, [" ".join(words[-50:]), *[" ".join(words)] * 2])
    )
    assert values(result_df, "doc_id", "removed_words") == [
        (0, 0),
        (1, 50),
        (2, 300_000),
    ]


def test_handles_null_and_duplicate_ids_and_clashing_columns(spark):
    passage = " ".join(generate_words(50, 1))
    other_passage = " ".join(generate_words(50, 2))
    texts = [passage, passage, passage, f"{other_passage} a", f"{other_passage} b"]
    df = make_corpus(spark, texts, [None, 7, 7, 8, 8])
    result_df = remove_repeated_passages(
        with_clashing_columns(df, "doc", "spans", "removed_words")
    )
    assert values(result_df, "doc_id", "removed_words") == [
        (None, 50),
        (7, 0),
        (7, 0),
        (8, 0),
        (8, 50),
    ]
    assert set(values(result_df, "doc", "spans")) == {("own doc", "own spans")}


def test_handles_empty_corpus(spark):
    assert remove_repeated_passages(make_corpus(spark, [])).isEmpty()


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_texts):
    expected = brute_force_remove_passages(sample_texts.values(), 50)
    assert collect_removal_results(deduplicated_texts(spark, sample_dir)) == expected
    assert sum(removed > 0 for _, removed, _ in expected) > 50
