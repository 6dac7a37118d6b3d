"""Synthetic text generators and helpers for checking sample corpus queries against DuckDB."""

import os
import random
import zlib
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tests.support import values
from tillweek.definitions import load_sql_definition

# Synthetic tokenizer edge cases: unusual whitespace, combining marks, special tokens, long words.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "a",
    "a b",
    "Hello, World! It's 2024: don't STOP... we'll (see).",
    "  two  spaces \n\n and a trailing one ",
    "no-break\u00a0 space\u2003 \u3000 \u2028\n\x85 \x1c \x1f x",
    "Cafe\u0301 \u0301alone e\u0323\u0302 \u212b \u1100\u1161\u11a8 <\u0338",
    "\u0130stanbul \u039f\u0394\u039f\u03a3 \u1e9e \u01c5",
    "\u65e5\u672c\u8a9e\u306e\u6587\u7ae0 \U0001f469\u200d\U0001f680 \u0663\u00bd",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext|",
    "nul\0byte \ufffd \ufeff</w> x</w>",
    "a" * 3000 + " " + "thing" * 700 + "!" * 1500,
]


def generate_words(num_words, seed):
    """Generate distinct synthetic words. Different seeds produce disjoint sets."""
    return [f"w{seed}x{i}" for i in range(num_words)]


def generate_prose(num_words, seed=0):
    """Generate ``num_words`` words of synthetic text with capitals, punctuation and line breaks."""
    rng = random.Random(seed)
    syllables = "th er an ing tion Re ble qu é ñ sch 7".split()
    separators = [" "] * 12 + [", ", ". ", ".\n", "'s "]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(word + rng.choice(separators) for word in words)


def generate_language_text(language, num_words, seed=0):
    """Generate text in a synthetic language. Each has its own syllables over a shared alphabet."""
    language_rng = random.Random(language)
    text_rng = random.Random(f"{language}{seed}")
    syllables = [
        "".join(language_rng.choices("aeioubdgklmnrst", k=3)) for _ in range(25)
    ]
    return " ".join("".join(text_rng.choices(syllables, k=2)) for _ in range(num_words))


def make_corpus(spark, texts, ids=None, **extra_columns):
    """Create a documents DataFrame with three partitions. ``ids`` defaults to 0, 1, 2, etc."""
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    table = pa.table(
        {"doc_id": ids, "text": pa.array(texts, pa.string()), **extra_columns}
    )
    return spark.createDataFrame(table).repartition(3)


def with_clashing_columns(df, *names):
    """Add string columns whose names collide with those used by an operator."""
    return df.selectExpr("*", *(f"'own {name}' AS `{name}`" for name in names))


def read_tokenizer_file(name):
    """Read the contents of a file in ``TOKENIZER_DIR``."""
    return (Path(os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")


@cache
def library_tokenizer(name):
    """Load the named tokenizer file directly with the ``tokenizers`` library."""
    return Tokenizer.from_str(read_tokenizer_file(name))


def reference_encode(name, text):
    """Encode the full text in a single call to the ``tokenizers`` library."""
    return library_tokenizer(name).encode(text or "", add_special_tokens=False)


def crc32(token_ids):
    """Compute the CRC-32 checksum of token ids encoded as little-endian 32-bit integers."""
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


def assert_matches_definition(spark, query, data_dir):
    """Assert that a query's schema and rows match its same-named SQL definition run in DuckDB."""
    connection = duckdb.connect()
    for name in ("documents", "pages", "embeddings"):
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    expected_df = spark.createDataFrame(
        connection.sql(load_sql_definition(query.__name__)).to_arrow_table()
    )
    actual_df = query(spark, data_dir)
    assert actual_df.dtypes == expected_df.dtypes
    assert values(actual_df) == values(expected_df)
