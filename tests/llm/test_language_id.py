"""Tests for language identification: held-out accuracy and error-correcting output codes."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_language_text,
    with_clashing_columns,
)
from tests.support import values
from tillweek.llm import language_id
from tillweek.llm.corpus import read_corpus_table
from tillweek.llm.language_id import (
    LanguageModel,
    identify_languages,
    make_codewords,
    train_language_model,
)
from tillweek.llm.queries import is_held_out, predicted_languages


def make_labelled_corpus(spark, languages, each=12):
    labels = [language for language in languages for _ in range(each)]
    texts = [
        generate_language_text(label, 60, seed) for seed, label in enumerate(labels, 1)
    ]
    return make_corpus(spark, texts, lang=pa.array(labels, pa.string()))


def collect_predictions(spark, model, texts):
    predictions = (
        identify_languages(make_corpus(spark, texts), model).orderBy("doc_id").collect()
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    return [(row.lang_pred, row.ambiguous, row.rejected) for row in predictions]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(make_labelled_corpus(spark, ["aa", "bb", "cc"]))


@pytest.mark.parametrize("languages, wrong_bits", [(4, 1), (5, 3), (12, 5), (200, 8)])
def test_decoder_corrects_bit_errors(languages, wrong_bits):
    codewords = make_codewords(languages)
    uniform_weights = np.full(codewords.shape, 1 / codewords.shape[1])
    decoder = LanguageModel(
        list(range(languages)), codewords, None, None, None, uniform_weights
    )
    flips = np.where(np.arange(codewords.shape[1]) < wrong_bits, -1, 1)
    margins = codewords * np.random.default_rng(8).permuted(
        np.tile(flips, (languages, 1)), axis=1
    )
    assert decoder.decode(margins)[0].tolist() == list(range(languages))


def test_classifies_unseen_texts_in_twelve_languages(spark):
    languages = [f"l{i:02d}" for i in range(12)]
    model = train_language_model(make_labelled_corpus(spark, languages))
    predictions = collect_predictions(
        spark, model, [generate_language_text(language, 25) for language in languages]
    )
    assert predictions == [(language, False, False) for language in languages]


def test_texts_without_letters_are_undetermined(spark, model):
    predictions_df = identify_languages(
        make_corpus(spark, [None, "", " \n", "12 + 3", "\u2603 \u00bd"]), model
    )
    assert (
        values(predictions_df, "lang_pred", "score", "rejected")
        == [("und", 0, True)] * 5
    )


def test_scores_full_text_and_flags_balanced_mix_as_ambiguous(spark, model):
    mostly_bb_text = (
        generate_language_text("aa", 20_000)
        + " "
        + generate_language_text("bb", 200_000).upper()
    )
    balanced_text = (
        generate_language_text("aa", 300) + " " + generate_language_text("bb", 300)
    )
    mostly_bb_pred, balanced_pred = collect_predictions(
        spark, model, [mostly_bb_text, balanced_text]
    )
    assert mostly_bb_pred == ("bb", False, False)
    assert balanced_pred[0] in ("aa", "bb") and balanced_pred[1:] == (True, True)


def test_score_depends_only_on_text(spark, model):
    text = generate_language_text("cc", 5)
    docs = make_corpus(
        spark, [text, "x", text, None, text], [None, 1, 2, 2, 2]
    ).coalesce(1)
    predictions_df = identify_languages(
        with_clashing_columns(docs, "lang", "score", "lang_pred"), model
    )
    baseline = identify_languages(make_corpus(spark, [text]), model).first()
    actual = values(
        predictions_df.where(predictions_df.text == text), "lang_pred", "score"
    )
    assert actual == [("cc", baseline.score)] * 3


@pytest.mark.parametrize("piece_bytes", [1, 2, 3, 7, 100])
def test_chunking_preserves_ngrams(monkeypatch, piece_bytes):
    texts = pa.array(EDGE_CASE_TEXTS)
    weights = np.random.default_rng(8).integers(
        0, 10**6, (2, 2**language_id.FEATURE_BITS)
    )
    expected = language_id._mean_evidence(texts, weights)
    monkeypatch.setattr(language_id, "_PIECE_BYTES", piece_bytes)
    np.testing.assert_equal(language_id._mean_evidence(texts, weights), expected)


def test_peak_memory_is_small_multiple_of_text_size(model):
    texts = pa.array([generate_language_text("aa", 1000) * 2000])
    tracemalloc.start()
    try:
        language_id._mean_evidence(texts, model.log_ratios)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 8 * texts.nbytes


def test_handles_single_language_and_empty_training_sets(spark):
    invalid_df = make_corpus(spark, [None, "42", "words"], lang=["bb", "cc", None])
    monolingual_model = train_language_model(
        make_labelled_corpus(spark, ["aa"]).union(invalid_df)
    )
    assert collect_predictions(spark, monolingual_model, ["a", ""]) == [
        ("aa", False, False),
        ("und", False, True),
    ]
    empty_model = train_language_model(make_labelled_corpus(spark, []))
    assert collect_predictions(spark, empty_model, ["a", ""]) == [
        ("und", False, False),
        ("und", False, True),
    ]
    assert collect_predictions(spark, empty_model, []) == []


def test_training_sample_is_capped_per_language(spark, monkeypatch):
    sample_sizes = []
    original_feature_shares = language_id._feature_shares

    def feature_shares_spy(sample_df, languages):
        sample_sizes.extend(values(sample_df.groupBy("language").count()))
        return original_feature_shares(sample_df, languages)

    monkeypatch.setattr(language_id, "_feature_shares", feature_shares_spy)
    docs = make_labelled_corpus(spark, ["aa"], each=900).union(
        make_labelled_corpus(spark, ["bb"], each=3)
    )
    train_language_model(docs.union(docs), documents_per_language=200)
    assert sample_sizes == [(0, 200), (1, 3)]


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = read_corpus_table(spark, sample_dir, "documents")
    predictions_df = predicted_languages(spark, sample_dir)
    held_out = predictions_df.where("held_out").join(docs, "doc_id").toPandas()
    assert len(held_out) > 200
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.98
    assert held_out.ambiguous.mean() <= 0.01

    relabelled_df = docs.where(is_held_out()).replace("en", "xx", "lang")
    docs.where(~is_held_out()).union(relabelled_df).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert values(predicted_languages(spark, tmp_path)) == values(predictions_df)
