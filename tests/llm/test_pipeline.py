"""Tests for the corpus pipeline stages, using known dirty records and edge-case tables."""

import pytest

import corpus_pipeline
from tests.llm.support import (
    reference_encode,
    generate_language_text,
    with_clashing_columns,
)
from tests.support import list_staging_dirs, values
from tillweek.llm.queries import BYTE_TOKENIZER
from tillweek.sources.scratch import stage

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

CLEAN_TEXTS = {
    doc_id: generate_language_text("ab"[doc_id % 2], 120, doc_id)
    for doc_id in range(20)
}
UNIQUE_PASSAGE = generate_language_text("a", 80, "own")
DIRTY_TEXTS = {
    20: None,
    21: "12 34 !!",
    22: generate_language_text("a", 400, "half")
    + " "
    + generate_language_text("b", 400, "half"),
    23: CLEAN_TEXTS[0],
    24: CLEAN_TEXTS[2].upper() + " " + generate_language_text("a", 3),
    25: " ".join([UNIQUE_PASSAGE, *CLEAN_TEXTS[4].split()[:60]]),
    26: " ".join(CLEAN_TEXTS[6].split()[:55] + CLEAN_TEXTS[8].split()[:55]),
}


@pytest.fixture(scope="module")
def documents(spark):
    rows = [
        (doc_id, text, "ab"[doc_id % 2], "web", len(text))
        for doc_id, text in CLEAN_TEXTS.items()
    ]
    rows += [(doc_id, text, None, None, None) for doc_id, text in DIRTY_TEXTS.items()]
    return spark.createDataFrame(
        [*rows, rows[1], (None, *rows[3][1:])], DOCUMENT_SCHEMA
    )


def test_cleaning_stages_remove_expected_records_and_preserve_schema(spark, documents):
    docs = with_clashing_columns(documents, "row", "rejected", "removed_words", "doc")
    ids_by_stage = []
    expected_dtypes = docs.dtypes
    for _, transform in corpus_pipeline.STAGES[:-1]:
        docs = stage(transform(spark, docs, ""))
        assert docs.dtypes == expected_dtypes
        ids_by_stage.append(values(docs, "doc_id"))
    assert ids_by_stage == [
        [None, *sorted([1, *CLEAN_TEXTS]), 23, 24, 25, 26],
        [*CLEAN_TEXTS, 25, 26],
        [*CLEAN_TEXTS, 25],
    ]
    texts = CLEAN_TEXTS | {25: f"{UNIQUE_PASSAGE} "}
    assert values(docs, "doc_id", "text", "n_chars") == [
        (doc_id, text, len(text)) for doc_id, text in texts.items()
    ]
    assert set(values(docs, "row", "removed_words")) == {
        ("own row", "own removed_words")
    }


def test_run_packs_cleaned_documents_and_deletes_intermediate_output(
    spark, documents, tmp_path
):
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    initial_staging_dirs = list_staging_dirs(spark)
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    texts = CLEAN_TEXTS | {25: f"{UNIQUE_PASSAGE} "}
    expected = [
        (doc_id, len(reference_encode(BYTE_TOKENIZER, text)) + 1)
        for doc_id, text in texts.items()
    ]
    assert values(packed_df.groupBy("doc_id").sum("length")) == expected
    assert len(list_staging_dirs(spark) - initial_staging_dirs) == 1


@pytest.mark.parametrize("rows", [[], [(None,) * 5] * 2], ids=["no rows", "only nulls"])
def test_stages_handle_empty_and_all_null_input(spark, rows):
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    counts = [
        transform(spark, docs, "").count() for _, transform in corpus_pipeline.STAGES
    ]
    assert counts == [0, *[len(rows)] * 3]
