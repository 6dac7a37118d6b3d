"""Tests for the BPE transducer and decoder against whole-word BPE and the tokenizers library."""

import json
import random
from hashlib import sha256
from itertools import cycle, islice

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    reference_encode,
    library_tokenizer,
    generate_prose,
    read_tokenizer_file,
    with_clashing_columns,
)
from tests.support import values
from tillweek.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, round_trip_digests
from tillweek.llm.streaming_bpe import (
    Codec,
    MergeTransducer,
    decode_ids,
    encode_texts,
    round_trip,
)
from tillweek.llm.tokenizing import TokenizerFile


def make_transducer(alphabet, merges):
    tokens = list(dict.fromkeys([*alphabet, *(left + right for left, right in merges)]))
    return MergeTransducer({token: n for n, token in enumerate(tokens)}, merges), tokens


def apply_merges_sequentially(word, merges):
    spaced = "".join(f" {symbol} " for symbol in word)
    for left, right in merges:
        spaced = spaced.replace(f" {left}  {right} ", f" {left}{right} ")
    return spaced.split()


def test_lookahead_covers_merge_chain_where_last_symbol_determines_first_token():
    alphabet = "abcdefgh"
    merges = list(zip(alphabet, alphabet[1:]))[::-1]
    assert [
        apply_merges_sequentially(word, merges)[0] for word in (alphabet, alphabet[:-1])
    ] == ["ab", "a"]
    assert make_transducer(alphabet, merges)[0].lookahead == 7
    assert make_transducer(alphabet, merges[::-1])[0].lookahead == 1


def test_windowed_encoding_matches_whole_word_bpe_for_random_merges():
    rng = random.Random(6)
    for _ in range(300):
        tokens, merges = list("abc"), []
        for _ in range(rng.randint(0, 25)):
            left, right = (
                tokens[int(rng.random() ** 2 * len(tokens))] for _ in range(2)
            )
            if left + right not in tokens:
                tokens.append(left + right)
                merges.append((left, right))
        transducer, vocab = make_transducer("abc", merges)
        word = "".join(rng.choices(tokens, k=300))
        assert [
            vocab[token_id] for token_id in transducer.run(word)
        ] == apply_merges_sequentially(word, merges)


def test_infinite_word_emits_tokens_with_bounded_delay():
    transducer = Codec(read_tokenizer_file(WORD_TOKENIZER)).transducer
    consumed = []
    symbols = (
        consumed.append(symbol) or symbol for symbol in cycle("internationalisation")
    )
    ids = list(islice(transducer.run(symbols), 500))
    emitted = sum(
        len(library_tokenizer(WORD_TOKENIZER).id_to_token(token_id)) for token_id in ids
    )
    assert len(consumed) - emitted <= transducer.window < 400
    assert ids == reference_encode(WORD_TOKENIZER, "".join(consumed)).ids[:500]


def test_rejects_out_of_order_merges_and_dropout():
    with pytest.raises(ValueError, match="before any that uses it"):
        make_transducer("ab", [("ab", "b"), ("a", "b")])
    config = json.loads(read_tokenizer_file(BYTE_TOKENIZER))
    config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        Codec(json.dumps(config))


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_incremental_decoding_matches_library(name):
    codec = Codec(read_tokenizer_file(name))
    rng = np.random.default_rng(6)
    for id_limit in [256, 52_000] * 50:
        ids = rng.integers(0, id_limit, 30)
        decoder = codec.decoder()
        text = "".join(map(decoder.feed, np.split(ids, len(ids)))) + decoder.finish()
        assert text == library_tokenizer(name).decode(
            ids.tolist(), skip_special_tokens=False
        )


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_edge_case_and_very_long_texts_match_library(spark, name):
    texts = [*EDGE_CASE_TEXTS, generate_prose(150_000)]
    tokenizer = TokenizerFile.read(spark, name)
    result_df = decode_ids(
        encode_texts(make_corpus(spark, texts), tokenizer), tokenizer
    )
    ids = [reference_encode(name, text).ids for text in texts]
    decoded = library_tokenizer(name).decode_batch(ids, skip_special_tokens=False)
    assert values(result_df.drop("text")) == list(zip(range(len(texts)), ids, decoded))
    assert name == WORD_TOKENIZER or decoded == [text or "" for text in texts]


def test_readable_decoding_skips_null_and_out_of_range_ids(spark):
    ids = reference_encode(WORD_TOKENIZER, "Caf\u00e9  \u65e5\u672c!").ids
    df = spark.createDataFrame([([None, -1, *ids, 10**6],), (None,)], "ids array<int>")
    result_df = decode_ids(df, TokenizerFile.read(spark, WORD_TOKENIZER), readable=True)
    assert values(result_df, "decoded") == ["", "caf\u00e9 \u65e5\u672c ! "]


def test_handles_duplicate_rows_clashing_columns_and_empty_input(spark):
    tokenizer = TokenizerFile.read(spark, WORD_TOKENIZER)
    df = with_clashing_columns(
        make_corpus(spark, ["A b"] * 2, [None] * 2), "ids", "decoded"
    )
    assert values(round_trip(df, tokenizer), "decoded") == ["a</w> b</w>"] * 2
    assert round_trip(make_corpus(spark, []), tokenizer).isEmpty()


def test_sample_corpus_digests_match_library(spark, sample_dir, sample_texts):
    def compute_digests(text):
        ids = reference_encode(WORD_TOKENIZER, text).ids
        decoded = library_tokenizer(WORD_TOKENIZER).decode(
            ids, skip_special_tokens=False
        )
        payloads = " ".join(map(str, ids)), decoded
        return len(ids), *(sha256(payload.encode()).hexdigest() for payload in payloads)

    expected = [
        (doc_id, *compute_digests(text)) for doc_id, text in sample_texts.items()
    ]
    assert values(round_trip_digests(spark, sample_dir)) == expected
