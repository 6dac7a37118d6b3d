"""Tests for per-section token counts against a scan of the tokenizers library's offsets."""

import random
import re

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    reference_encode,
    generate_prose,
    with_clashing_columns,
)
from tests.support import values
from tillweek.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, line_token_counts
from tillweek.llm.token_counts import count_field_tokens, count_section_tokens
from tillweek.llm.tokenizing import TokenizerFile

SECTIONED_SCHEMA = (
    "doc_id long, text string, parts array<struct<name string, start int, end int>>"
)


@pytest.fixture(scope="module")
def tokenizer(spark):
    return TokenizerFile.read(spark, BYTE_TOKENIZER)


def reference_token_counts(tokenizer_name, text, sections, rule="middle"):
    spans = reference_encode(tokenizer_name, text).offsets
    selectors = {
        "first": min,
        "last": max,
        "middle": lambda offsets: offsets[(len(offsets) - 1) // 2],
    }
    anchors = [selectors[rule](range(*span)) for span in spans]
    return len(spans), [
        (
            label,
            start,
            end,
            sum(start <= anchor < end for anchor in anchors),
            sum(
                token_start < bound < token_end
                for token_start, token_end in spans
                for bound in (start, end)
            ),
        )
        for label, start, end in sections
    ]


def lines(text):
    matches = re.finditer(r"[^\n]*\n|[^\n]+", text or "")
    return [(f"line {number}", *line.span()) for number, line in enumerate(matches, 1)]


def collect_token_counts(df):
    return [
        (row.n_tokens, list(map(tuple, row.sections)))
        for row in df.sort("doc_id").collect()
    ]


@pytest.mark.parametrize(
    "rule, counts", [("first", [2, 0]), ("middle", [2, 0]), ("last", [1, 1])]
)
def test_token_spanning_two_fields_is_assigned_by_rule(spark, tokenizer, rule, counts):
    schema = "title string, note string, text string"
    df = spark.createDataFrame([("Hello wo", None, "rld")], schema)
    (row,) = count_field_tokens(
        df, tokenizer, ["title", "note", "text"], "", rule
    ).collect()
    title, note, text = row.sections
    assert (row.text, row.n_tokens, note.n_tokens) == ("Hello world", 2, 0)
    assert [title.n_tokens, text.n_tokens] == counts
    assert title.n_crossing == text.n_crossing == 1


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@pytest.mark.parametrize("rule", ["first", "middle", "last"])
def test_handles_sections_with_overlaps_or_gaps(spark, name, rule):
    rng, rows = random.Random(9), []
    for doc_id, text in enumerate(
        [*EDGE_CASE_TEXTS, *(generate_prose(30, seed) for seed in range(30))]
    ):
        spans = (sorted(rng.choices(range(len(text or "") + 1), k=2)) for _ in range(6))
        rows.append((doc_id, text, [("part", *span) for span in spans]))
    sectioned_df = spark.createDataFrame(rows, SECTIONED_SCHEMA).coalesce(2)
    result_df = count_section_tokens(
        sectioned_df, TokenizerFile.read(spark, name), "parts", rule
    )
    assert collect_token_counts(result_df) == [
        reference_token_counts(name, text, parts, rule) for _, text, parts in rows
    ]


def test_sections_are_clamped_to_text_bounds(spark, tokenizer):
    parts = [(None, None, None), None, ("wide", -4, 99), ("backwards", 3, 1)]
    df = spark.createDataFrame(
        [(0, "a b", parts), (1, "c d", None)], SECTIONED_SCHEMA
    ).coalesce(1)
    assert collect_token_counts(count_section_tokens(df, tokenizer, "parts")) == [
        (2, [(None, 0, 3, 2, 0), ("wide", 0, 3, 2, 0), ("backwards", 3, 3, 0, 0)]),
        (2, []),
    ]


def test_line_token_counts_sum_to_total_for_edge_case_and_long_texts(spark, tokenizer):
    texts = [*EDGE_CASE_TEXTS, generate_prose(150_000)]
    actual = collect_token_counts(
        count_section_tokens(make_corpus(spark, texts), tokenizer)
    )
    assert actual[:-1] == [
        reference_token_counts(BYTE_TOKENIZER, t, lines(t)) for t in EDGE_CASE_TEXTS
    ]
    assert all(total == sum(line[3] for line in sections) for total, sections in actual)


def test_handles_duplicate_rows_clashing_columns_and_empty_input(spark, tokenizer):
    df = with_clashing_columns(
        make_corpus(spark, ["a b"] * 2, [None] * 2), "n_tokens", "sections"
    )
    assert values(count_section_tokens(df, tokenizer), "n_tokens") == [2, 2]
    assert count_section_tokens(make_corpus(spark, []), tokenizer).isEmpty()


def test_sample_corpus_matches_reference(spark, sample_dir, sample_texts):
    expected = [
        reference_token_counts(BYTE_TOKENIZER, text, lines(text))
        for text in sample_texts.values()
    ]
    assert collect_token_counts(line_token_counts(spark, sample_dir)) == expected
