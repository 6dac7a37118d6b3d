"""Queries that run each operator with production settings on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillweek.llm.corpus import read_corpus_table
from tillweek.llm.jaccard_join import link_near_duplicates
from tillweek.llm.language_id import identify_languages, train_language_model
from tillweek.llm.packing import pack_documents
from tillweek.llm.repeated_passages import remove_repeated_passages
from tillweek.llm.streaming_bpe import round_trip
from tillweek.llm.token_counts import count_section_tokens
from tillweek.llm.token_files import read_token_files, write_token_files
from tillweek.llm.tokenizing import TokenizerFile
from tillweek.llm.top_k import quantise, find_top_k_by_inner_product
from tillweek.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, classify_urls
from tillweek.sources.scratch import create_scratch_folder

URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)

# Tokenizer files in $TOKENIZER_DIR and their end-of-document token ids.
WORD_TOKENIZER = "word_bpe_49k.json"
WORD_END_ID = 1
BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_END_ID = 2
SEQUENCE_TOKENS = 1024

VECTOR_SCALE = 256
QUERY_ID_STEP = 50
NUM_NEIGHBOURS = 5


def is_held_out() -> Column:
    """Flag the 25% of documents held out from language model training; null for a null id."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path and longest matching rule, and whether the page is allowed."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, spark.createDataFrame(URL_RULES, RULE_SCHEMA)).drop(
        "url"
    )


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document."""
    return remove_repeated_passages(_read_texts(spark, data_dir))


def token_file_checksums(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files and return each document's offset, length and checksum."""
    output_dir = output_dir or create_scratch_folder(spark, "tokens")
    tokenizer = TokenizerFile.read(spark, WORD_TOKENIZER)
    write_token_files(_read_texts(spark, data_dir), output_dir, tokenizer, WORD_END_ID)
    stored = read_token_files(spark, output_dir, packed=True)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component at a Jaccard similarity of 0.75 or more."""
    return link_near_duplicates(_read_texts(spark, data_dir))


def round_trip_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    encoded = round_trip(
        _read_texts(spark, data_dir), TokenizerFile.read(spark, WORD_TOKENIZER)
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return the position of each piece."""
    tokenizer = TokenizerFile.read(spark, BYTE_TOKENIZER)
    texts = _read_texts(spark, data_dir)
    return pack_documents(
        texts, tokenizer, SEQUENCE_TOKENS, BYTE_END_ID, with_ids=False
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = train_language_model(documents.where(~is_held_out()))
    return identify_languages(documents.select("doc_id", "text"), model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and per-line token counts."""
    tokenizer = TokenizerFile.read(spark, BYTE_TOKENIZER)
    return count_section_tokens(_read_texts(spark, data_dir), tokenizer).drop("text")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours by inner product for every 50th vector, excluding itself."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.withColumn(
        "vector", quantise(F.col("embedding"), VECTOR_SCALE)
    )
    queries = vectors.where(F.col("vec_id") % QUERY_ID_STEP == 0)
    return find_top_k_by_inner_product(queries, vectors, NUM_NEIGHBOURS)
