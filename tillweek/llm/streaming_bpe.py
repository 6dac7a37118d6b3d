"""Streaming byte-pair encoding (BPE) and incremental decoding.

Later symbols in a word can only affect a bounded suffix of the preceding tokens, and that bound can
be derived from the merge list (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
The transducer merges a fixed-size window, emits the tokens that end before this lookahead region,
and advances. Its memory use is independent of word length.

Normalisation and pre-tokenization are delegated to the tokenizer file's own pipeline, so they use
the same Unicode tables as the ``tokenizers`` library. Ids and decoded text match that library.
"""

from __future__ import annotations

import codecs
import json
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillweek.llm.arrays import as_lists, flatten_bytes, flatten_lists
from tillweek.llm.tasks import Columns, with_computed_columns
from tillweek.llm.tokenizing import FragmentCache, TokenizerFile

_NO_MERGE = 2**30
_IDS_PER_STEP = 4096
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_FLAGS = ("lstrip", "rstrip", "single_word", "normalized")


def encode_texts(df: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column, treating null text as empty.

    Special tokens are not added, but any that appear literally in the text map to their ids. All
    rows are preserved, including duplicates, and an existing ``ids`` column is replaced. Texts are
    never truncated, and empty input returns no rows.
    """

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        return [as_lists(*_get_codec(tokenizer.content.value).encode(batch["text"]))]

    return with_computed_columns(df, encode_batch, "ids array<int>", text=F.col("text"))


def decode_ids(
    df: DataFrame, tokenizer: TokenizerFile, readable: bool = False
) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column, skipping null and unknown ids.

    If the tokenizer file defines no decoder, token strings are joined with spaces, as in the
    ``tokenizers`` library. With ``readable``, tokens are decoded to their bytes, with a space after
    each word. Invalid UTF-8 is replaced with U+FFFD.
    """

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        return [
            _get_codec(tokenizer.content.value).decode(
                *flatten_lists(batch["ids"]), readable
            )
        ]

    return with_computed_columns(
        df, decode_batch, "decoded string", ids=F.array_compact("ids")
    )


def round_trip(df: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Apply the equivalent of ``encode_texts`` followed by ``decode_ids`` in a single pass."""

    def round_trip_batch(batch: pa.RecordBatch) -> Columns:
        codec = _get_codec(tokenizer.content.value)
        ids, offsets = codec.encode(batch["text"])
        return as_lists(ids, offsets), codec.decode(ids, offsets, readable=False)

    return with_computed_columns(
        df, round_trip_batch, "ids array<int>, decoded string", text=F.col("text")
    )


class MergeTransducer:
    """Streaming transducer that converts the symbols of one word into token ids.

    Attributes:
        lookahead: Number of symbols that must be read past a token's end before it is final.
        window: Maximum number of symbols merged at once.
    """

    def __init__(
        self,
        vocabulary: dict[str, int],
        merges: Iterable[tuple[str, str]],
        end_of_word_suffix: str = "",
    ) -> None:
        rules = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges]
        self._vocabulary = vocabulary
        self._word_end = end_of_word_suffix
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(rules)
        }
        self._merged = [merged for _, _, merged in rules]
        self._widths: dict[int, int] = {}
        self.lookahead = self._measure(rules)
        self.window = 2 * self.lookahead + max(self._widths.values(), default=1)

    def _measure(self, rules: list[tuple[int, int, int]]) -> int:
        """Compute token widths and the required lookahead by scanning the merges in rank order.

        A token is unstable if unread symbols could change it. ``reach[token]`` is the maximum
        distance from the end at which it can start as the first unstable token. A merge rule with
        the preceding token makes that token unstable too, whether or not the merge is applied.
        """
        reach: dict[int, int] = {}
        pending_tokens = set(self._merged)
        for left, right, merged in rules:
            if (
                left in pending_tokens
                or right in pending_tokens
                or merged not in pending_tokens
            ):
                raise ValueError(
                    "Each token must be made by one merge, before any that uses it"
                )
            pending_tokens.remove(merged)
            width = self._widths.get(left, 1)
            self._widths[merged] = width + self._widths.get(right, 1)
            reach[left] = reach[merged] = max(
                reach.get(left, 0), reach.get(right, 0) + width
            )
        return max(reach.values(), default=0)

    def run(self, symbols: Iterable[str]) -> Iterator[int]:
        """Yield each token id of a word once later symbols can no longer change it."""
        symbol_iter = iter(symbols)
        buffer = list(islice(symbol_iter, self.window + 1))
        while len(buffer) > self.window:
            consumed = 0
            for token in self._merge(buffer[: self.window]):
                width = self._widths.get(token, 1)
                if consumed + width > self.window - self.lookahead:
                    break
                consumed += width
                yield token
            buffer = [*buffer[consumed:], *islice(symbol_iter, consumed)]
        if buffer:
            buffer[-1] += self._word_end
            yield from self._merge(buffer)

    def _merge(self, symbols: list[str]) -> list[int]:
        tokens = [self._vocabulary[symbol] for symbol in symbols]
        get_rank = self._ranks.get
        ranks = [get_rank(pair, _NO_MERGE) for pair in pairwise(tokens)]
        while ranks and (min_rank := min(ranks)) != _NO_MERGE:
            index = ranks.index(min_rank)
            tokens[index] = merged = self._merged[min_rank]
            del tokens[index + 1], ranks[index]
            if index:
                ranks[index - 1] = get_rank((tokens[index - 1], merged), _NO_MERGE)
            if index < len(ranks):
                ranks[index] = get_rank((merged, tokens[index + 1]), _NO_MERGE)
        return tokens


class TextDecoder:
    """Incremental decoder from token ids to text.

    Buffers up to three bytes of an incomplete UTF-8 character and tracks whether a token has been
    seen. Each entry in ``token_bytes`` starts with ``lead`` separator bytes, which are skipped for
    the first token.
    """

    def __init__(self, token_bytes: pa.Array, lead: int = 0) -> None:
        self._token_bytes = token_bytes
        self._skip = lead
        self._unfinished = b""

    def feed(self, ids: np.ndarray) -> str:
        """Decode the next chunk of ids and return the completed characters."""
        valid_ids = ids[(ids >= 0) & (ids < len(self._token_bytes))]
        content = flatten_bytes(self._token_bytes.take(valid_ids))[0].tobytes()
        if content:
            content, self._skip = content[self._skip :], 0
        content = self._unfinished + content
        text, consumed = codecs.utf_8_decode(content, "replace", False)
        self._unfinished = content[consumed:]
        return text

    def finish(self) -> str:
        """Decode any incomplete trailing character as U+FFFD."""
        return self._unfinished.decode("utf-8", "replace")


def _byte_symbols() -> dict[str, int]:
    """Map byte-level symbols to bytes. Space and unprintable bytes use code points above U+00FF."""
    printable = [byte for byte in range(256) if chr(byte).isprintable() and byte != 32]
    remapped = (byte for byte in range(256) if byte not in printable)
    return {chr(b): b for b in printable} | {
        chr(256 + n): b for n, b in enumerate(remapped)
    }


class Codec:
    """Encodes and decodes with a byte-level BPE tokenizer file."""

    def __init__(self, content: str) -> None:
        config = json.loads(content)
        tokenizer = Tokenizer.from_str(content)
        model = config["model"]
        _check_supported(config)
        end_of_word_suffix = model["end_of_word_suffix"] or ""
        merges = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        self.transducer = MergeTransducer(model["vocab"], merges, end_of_word_suffix)
        self._normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        special_patterns = map(re.escape, sorted(self._special, key=len, reverse=True))
        self._around_special = re.compile(
            f"({'|'.join(special_patterns) or '(?!)'})"
        ).split
        self._cache = FragmentCache(
            config, lambda texts: list(map(self._encode_one, texts))
        )
        self._has_decoder = config["decoder"] is not None

        id_to_token = {
            token_id: token
            for token, token_id in (model["vocab"] | self._special).items()
        }
        tokens = [
            id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 1)
        ]
        symbol_to_byte = _byte_symbols()

        def token_to_bytes(token: str) -> bytes:
            if token in self._special:
                return token.encode()
            stem = token.removesuffix(end_of_word_suffix)
            return bytes(map(symbol_to_byte.__getitem__, stem)) + b" " * (stem != token)

        self._raw = pa.array(map(token_to_bytes, tokens), pa.large_binary())
        self._spelled = pa.array(
            [token and f" {token}" for token in tokens], pa.large_binary()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts, with row offsets."""
        return self._cache.ids(texts)

    def decoder(self, readable: bool = False) -> TextDecoder:
        """Create an incremental decoder for a single text."""
        if readable or self._has_decoder:
            return TextDecoder(self._raw)
        return TextDecoder(self._spelled, lead=1)

    def decode(self, ids: np.ndarray, offsets: np.ndarray, readable: bool) -> list[str]:
        """Decode each row of token ids to text."""
        texts = []
        for start, end in pairwise(offsets.tolist()):
            decoder, chunk_starts = self.decoder(readable), range(
                start, end, _IDS_PER_STEP
            )
            parts = [
                decoder.feed(ids[i : min(i + _IDS_PER_STEP, end)]) for i in chunk_starts
            ]
            texts.append("".join([*parts, decoder.finish()]))
        return texts

    def _encode_one(self, text: str) -> bytes:
        ids = array("i")
        for part in self._around_special(text):
            if part in self._special:
                ids.append(self._special[part])
                continue
            for word, _ in self._split(self._normalise(part)):
                ids.extend(self.transducer.run(word))
        return ids.tobytes()


def _check_supported(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"]
    if model["type"] != "BPE" or '"ByteLevel"' not in json.dumps(
        config["pre_tokenizer"]
    ):
        raise ValueError("The tokenizer must be a byte-level BPE")
    unsupported = [name for name in _UNSUPPORTED_OPTIONS if model.get(name)]
    unsupported += [
        flag
        for flag in _UNSUPPORTED_FLAGS
        if any(t[flag] for t in config["added_tokens"])
    ]
    unsupported += (
        [decoder["type"]] if decoder and decoder["type"] != "ByteLevel" else []
    )
    if unsupported:
        raise ValueError(f"Unsupported tokenizer options: {', '.join(unsupported)}")


@lru_cache(maxsize=1)
def _get_codec(content: str) -> Codec:
    return Codec(content)
