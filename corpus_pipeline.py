"""Four-stage pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Its
result is checkpointed as Parquet under ``spark.checkpoint.dir``, so losing an executor recomputes
at most part of one stage. All stages except the last preserve their input columns.

Every stage processes texts of any length without truncation and returns empty output for empty
input. Extra columns pass through unchanged, even if their names collide with an operator's own
columns, and are dropped by the last stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillweek.llm.corpus import read_corpus_table
from tillweek.llm.jaccard_join import drop_near_duplicates
from tillweek.llm.language_id import identify_languages, train_language_model
from tillweek.llm.packing import pack_documents
from tillweek.llm.queries import (
    BYTE_END_ID,
    BYTE_TOKENIZER,
    SEQUENCE_TOKENS,
    is_held_out,
)
from tillweek.llm.repeated_passages import remove_repeated_passages
from tillweek.llm.tasks import working_stages
from tillweek.llm.tokenizing import TokenizerFile
from tillweek.sources.scratch import release, stage


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents with no text, no letters or an ambiguous language.

    The model is trained on the ``lang`` labels in ``docs``. Unlabelled documents are classified
    too; if there are no labels, all documents containing letters are kept. Duplicate rows get the
    same result.
    """
    model = train_language_model(docs.where(~is_held_out()))
    predictions_df = identify_languages(
        docs.select("text", F.struct("*").alias("row")), model
    )
    return predictions_df.where(~F.col("rejected")).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest id per group.

    Documents without words are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long passages that appear in an earlier document and update ``n_chars``.

    Documents with all their words removed are dropped. Those whose text was already blank or null
    pass through unchanged.
    """
    deduped_df = remove_repeated_passages(
        docs.select("doc_id", "text", _row_with_null_text().alias("row"))
    )
    is_modified = F.col("removed_words") > 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.when(is_modified, F.length("text")).otherwise(row["n_chars"])
        )
    filtered_df = deduped_df.where(~is_modified | F.col("text").rlike(r"\S"))
    return filtered_df.select(row.alias("row")).select("row.*")


def _row_with_null_text() -> Column:
    return F.struct("*").withField("text", F.lit(None).cast("string"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a packed sequence.

    Null text is treated as empty. Every row is packed, including duplicates.
    """
    tokenizer = TokenizerFile.read(spark, BYTE_TOKENIZER)
    return pack_documents(docs, tokenizer, SEQUENCE_TOKENS, BYTE_END_ID)


STAGES = [
    ("language_id", keep_identified_languages),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with working_stages(spark) as pipeline_scope:
        for stage_index, (_, transform) in enumerate(STAGES):
            with working_stages(spark) as stage_scope:
                previous_docs, docs = docs, stage_scope.keep(
                    stage(transform(spark, docs, sf_dir))
                )
            if stage_index:
                release(previous_docs)
        return pipeline_scope.keep(docs)
