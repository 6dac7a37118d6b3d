"""Tokenize texts with a cache so that each distinct word is encoded only once.

Texts are split at boundaries that no token can span, the distinct fragments are encoded, and the
results are concatenated. The token IDs are identical to those from encoding each text in one call.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillweek.llm.arrays import (
    as_binaries,
    lengths_to_offsets,
    byte_to_char_offsets,
    flatten_bytes,
)
from tillweek.llm.memo import MemoCache
from tillweek.llm.words import is_ascii_letter, is_space
from tillweek.sources.storage import StoragePath

MAX_TOKENIZER_BYTES = 64 * 1024**2

_FRAGMENTS_PER_CALL = 256
_FRAGMENTS_PER_LOOKUP = 2**19

# Characters that commonly end a run of letters, in prose or in data without spaces such as Base64.
_CLOSING_CHARS = b'!"),.:;?+/0123456789'

# Chinese and Japanese have no spaces either. These are their commas and full stop, and the
# inclusive ranges of hiragana and ideographs that every Unicode version classifies as letters.
_CJK_CLOSING_CHARS = "\u3001\u3002\uff0c"
_CJK_LETTER_RANGES = ("\u3041\u3094", "\u4e00\u9fa5")

# Normalisers and pre-tokenizer patterns known not to depend on context across a split point.
_SPLIT_SAFE_NORMALISERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

_IS_CLOSING_CHAR = np.isin(np.arange(256), list(_CLOSING_CHARS))


def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end a Unicode whitespace character."""
    table = np.zeros((256, 256), bool)
    for encoded in (
        chr(code_point).encode()
        for code_point in range(0x3001)
        if chr(code_point).isspace()
    ):
        table[encoded[-2] if len(encoded) > 1 else slice(None), encoded[-1]] = True
    return table


_IS_WHITESPACE_SUFFIX = _build_whitespace_suffix_table()


@dataclass(frozen=True)
class TokenizerFile:
    """A ``tokenizers`` JSON file, broadcast so that executors don't need a local copy."""

    content: Broadcast
    vocabulary_size: int

    @classmethod
    def read(
        cls, spark: SparkSession, name: str, directory: str | None = None
    ) -> TokenizerFile:
        """Read the file ``name`` from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        directory = (
            directory or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
        )
        text = (StoragePath(spark, directory) / name).read_text()
        if len(text) > MAX_TOKENIZER_BYTES:
            raise ValueError(f"{name} is larger than {MAX_TOKENIZER_BYTES} bytes")
        vocabulary_size = max(Tokenizer.from_str(text).get_vocab().values()) + 1
        return cls(spark.sparkContext.broadcast(text), vocabulary_size)

    def id_type(self, eos_id: int = 0) -> np.dtype:
        """Return the narrowest little-endian dtype that fits every token ID and ``eos_id``."""
        return np.dtype(
            "<u2" if max(self.vocabulary_size - 1, eos_id) < 2**16 else "<u4"
        )


def _get_pipeline_steps(config: dict | None, key: str) -> list[dict]:
    return config.get(key, [config]) if config else []


def supports_splitting(config: dict) -> bool:
    """Return whether the tokenizer is guaranteed to encode each side of a split independently."""
    pre_tokenizers = _get_pipeline_steps(config["pre_tokenizer"], "pretokenizers")
    byte_level_steps = [
        s
        for s in pre_tokenizers
        if s["type"] == "ByteLevel" and not s["add_prefix_space"]
    ]
    return (
        all(
            step in _SPLIT_SAFE_NORMALISERS
            for step in _get_pipeline_steps(config["normalizer"], "normalizers")
        )
        and all(
            step == _WORD_SPLIT or step in byte_level_steps for step in pre_tokenizers
        )
        and any(
            step == _WORD_SPLIT or step.get("use_regex", True)
            for step in pre_tokenizers[:1]
        )
        and not config["model"].get("dropout")
        and all(map(_is_split_safe_token, config["added_tokens"]))
    )


def _is_split_safe_token(token: dict) -> bool:
    is_single_fragment = (
        len(_find_split_offsets(*flatten_bytes(pa.array([token["content"]])))) == 2
    )
    return is_single_fragment and not (
        token["lstrip"] or token["rstrip"] or token["single_word"]
    )


def _find_split_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find split points: whitespace starts, closing characters after letters, and text boundaries."""
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = _IS_CLOSING_CHAR.take(data[1:]) & is_ascii_letter(data[:-1])
    space_offsets = np.flatnonzero(is_space(data[2:])) + 2
    is_split[space_offsets] = ~_IS_WHITESPACE_SUFFIX[
        data[space_offsets - 2], data[space_offsets - 1]
    ]
    is_split[_find_cjk_split_offsets(data)] = True
    is_split[offsets] = True
    return np.flatnonzero(is_split)


def _find_cjk_split_offsets(data: np.ndarray) -> np.ndarray:
    """Find offsets where a three-byte CJK closing character follows a three-byte CJK letter."""
    starts = np.flatnonzero(data[:-2] >> 4 == 0b1110)
    high, middle, low = (data[starts + i].astype(np.uint16) for i in range(3))
    code_points = high << 12 | (middle & 63) << 6 | low & 63
    is_letter = np.any(
        [
            (code_points >= ord(a)) & (code_points <= ord(z))
            for a, z in _CJK_LETTER_RANGES
        ],
        axis=0,
    )
    is_closing_char = np.isin(code_points, list(map(ord, _CJK_CLOSING_CHARS)))
    return starts[1:][is_closing_char[1:] & is_letter[:-1] & (np.diff(starts) == 3)]


class FragmentCache:
    """Splits texts into fragments and caches the bytes that ``encode`` returns for each one.

    If the tokenizer does not support splitting, each text is treated as a single fragment.
    """

    def __init__(
        self, config: dict, encode: Callable[[list[str]], list[bytes]]
    ) -> None:
        self._cut = supports_splitting(config)
        self._memo = MemoCache(
            lambda misses: encode(
                [fragment.decode("utf-8", "replace") for fragment in misses]
            )
        )

    def apply(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the fragment offsets in ``data``, the concatenated results and the result offsets."""
        split_offsets = (
            _find_split_offsets(data, offsets) if self._cut else np.unique(offsets)
        )
        fragments = as_binaries(data, split_offsets)
        results = []
        for batch_start in range(0, len(fragments), _FRAGMENTS_PER_LOOKUP):
            batch = fragments.slice(
                batch_start, _FRAGMENTS_PER_LOOKUP
            ).dictionary_encode()
            results.append(self._memo.apply(batch.dictionary).take(batch.indices))
        return split_offsets, *flatten_bytes(
            pa.chunked_array(results, pa.large_binary()).combine_chunks()
        )

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token IDs and per-text offsets, assuming ``encode`` produces 32-bit IDs."""
        data, offsets = flatten_bytes(texts)
        split_offsets, results, result_offsets = self.apply(data, offsets)
        return (
            results.view("<i4"),
            result_offsets[np.searchsorted(split_offsets, offsets)] // 4,
        )


class Encoder:
    """A ``tokenizers`` wrapper that encodes without adding special tokens, truncating or padding."""

    def __init__(self, content: str) -> None:
        config = json.loads(content)
        self._tokenizer = Tokenizer.from_str(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._ids = FragmentCache(
            config, lambda fragments: self._encode(fragments, "ids")
        )
        self._spans = FragmentCache(
            config, lambda fragments: self._encode(fragments, "offsets")
        )

    def ids(
        self, texts: pa.Array, eos_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token IDs and per-text offsets, appending ``eos_id`` to each text if given."""
        token_ids, offsets = self._ids.ids(texts)
        if eos_id is None:
            return token_ids, offsets
        return np.insert(token_ids, offsets[1:], eos_id), offsets + np.arange(
            len(offsets)
        )

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token starts and ends (in code points across all texts) and per-text token offsets."""
        data, offsets = flatten_bytes(texts)
        split_offsets, results, result_offsets = self._spans.apply(data, offsets)
        char_offsets = results.view("<i4")
        token_offsets = result_offsets // 8
        shifts = np.repeat(
            byte_to_char_offsets(data, split_offsets[:-1]), np.diff(token_offsets)
        )
        text_offsets = token_offsets[np.searchsorted(split_offsets, offsets)]
        return char_offsets[0::2] + shifts, char_offsets[1::2] + shifts, text_offsets

    def _encode(self, fragments: list[str], attribute: str) -> list[bytes]:
        results = []
        for batch_start in range(0, len(fragments), _FRAGMENTS_PER_CALL):
            batch = fragments[batch_start : batch_start + _FRAGMENTS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            packed = np.array(getattr(encoding, attribute), "<i4").tobytes()
            token_counts = np.bincount(
                np.array(encoding.word_ids, int), minlength=len(batch)
            )
            offsets = lengths_to_offsets(token_counts) * (
                len(packed) // max(len(encoding), 1)
            )
            results += [packed[start:end] for start, end in pairwise(offsets.tolist())]
        return results


@lru_cache(maxsize=1)
def encoder_for(content: str) -> Encoder:
    """Return the per-process encoder for a tokenizer file, reusing its cache across tasks."""
    return Encoder(content)
