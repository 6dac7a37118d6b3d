"""Tests that encoding with the fragment cache matches encoding each text in a single call."""

import json
import random
from base64 import b64encode
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_TEXTS, reference_encode, read_tokenizer_file
from tillweek.llm.memo import MemoCache
from tillweek.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tillweek.llm.streaming_bpe import Codec
from tillweek.llm.tokenizing import Encoder, FragmentCache, supports_splitting

TEXT_FRAGMENTS = [
    *"aZs'.,!) \n\t\x0b\x1c\x85\xa0\u2003\u0301\u00e9\u00df\u03a31",
    "<|endoftext|>",
    "'ll",
]
TEXT_FRAGMENTS += "+/7\u3001\u3002\uff0c\u3041\u304b\u3094\u3099\u4e00\u9fa5\u4dff"
TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8")
).map("".join)


def split_by_offsets(ids, offsets):
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def encoders(request):
    content = read_tokenizer_file(request.param)
    assert supports_splitting(json.loads(content))
    return request.param, Encoder(content).ids, Codec(content).encode


@settings(deadline=None, database=None, max_examples=400)
@given(
    texts=st.lists(TEXT_STRATEGY | st.sampled_from(EDGE_CASE_TEXTS[:-1]), max_size=6)
)
def test_token_ids_match_library_for_arbitrary_texts(encoders, texts):
    name, *encode_fns = encoders
    expected = [reference_encode(name, text).ids for text in texts]
    for encode in encode_fns:
        assert split_by_offsets(*encode(pa.array(texts, pa.string()))) == expected


def texts_without_spaces():
    """Return synthetic Base64 and Chinese texts."""
    rng = random.Random(9)
    characters = [*map(chr, range(0x4E00, 0x9FA5, 400)), *"\u3001\u3002\uff0c"]
    return [
        b64encode(rng.randbytes(9000)).decode(),
        "".join(rng.choices(characters, k=9000)),
    ]


def test_texts_without_spaces_are_encoded_in_short_fragments():
    lengths = []

    def encode(fragments):
        lengths.extend(map(len, fragments))
        return [b""] * len(fragments)

    cache = FragmentCache(json.loads(read_tokenizer_file(BYTE_TOKENIZER)), encode)
    cache.ids(pa.array(texts_without_spaces()))
    assert max(lengths) < 300


def test_batched_fragment_lookups_match_library(encoders, monkeypatch):
    monkeypatch.setattr("tillweek.llm.tokenizing._FRAGMENTS_PER_LOOKUP", 100)
    name, *encode_fns = encoders
    texts = [
        *texts_without_spaces(),
        "".join(random.Random(9).choices(TEXT_FRAGMENTS, k=50_000)),
    ]
    expected = [reference_encode(name, text).ids for text in texts]
    for encode in encode_fns:
        assert split_by_offsets(*encode(pa.array(texts))) == expected


def test_memo_cache_handles_collisions_and_resets():
    rng, computed = random.Random(7), []
    cache = MemoCache(
        lambda keys: [computed.append(key) or key[1:] * 3 for key in keys], entries=64
    )
    for batch in range(300):
        keys = {b"%d" % rng.randrange(batch // 5, batch // 5 + 30) for _ in range(10)}
        keys = [*keys, *[b"long" * 1000] * (batch == 100)]
        results = cache.apply(pa.array(keys, pa.large_binary()))
        assert results.to_pylist() == [key[1:] * 3 for key in keys]
    assert len(computed) < 600


def test_encodes_whole_texts_when_tokenizer_does_not_support_splitting():
    config = json.loads(read_tokenizer_file(BYTE_TOKENIZER))
    config["pre_tokenizer"]["add_prefix_space"] = True
    content = json.dumps(config)
    text = "one, two.\nthree"
    assert not supports_splitting(config)
    expected = [Tokenizer.from_str(content).encode(text).ids, []]
    assert split_by_offsets(*Encoder(content).ids(pa.array([text, None]))) == expected
