"""Pack documents into fixed-length training sequences with little padding.

Pieces of the same length are interchangeable, so planning needs only a length histogram, whose size
is independent of the corpus size. One plan is built for the whole corpus, and Spark then assigns
the pieces of each length to their slots in the plan.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillweek.llm.arrays import as_binaries, lengths_to_offsets, offsets_to_row_indices
from tillweek.llm.packing_plan import Pattern, plan_sequences
from tillweek.llm.tasks import Columns, map_slices
from tillweek.llm.tokenizing import TokenizerFile, encoder_for
from tillweek.session import get_shuffle_partitions
from tillweek.sources.scratch import stage

# Pieces of each length are numbered in salted groups, small enough for each task to get several.
_GROUPS_PER_TASK = 8
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def pack_documents(
    documents: DataFrame,
    tokenizer: TokenizerFile,
    capacity: int,
    end_id: int,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and assign each piece a sequence and offset.

    Only documents longer than ``capacity`` are split, and only their first piece can be partial.
    Returns one row per piece with ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in
    the document), ``length``, ``ids_crc32`` (a checksum of the ids as little-endian 32-bit
    integers), ``sequence_id`` and ``offset``. ``with_ids`` adds ``ids``, as bytes of the
    tokenizer's id type.

    A null text is treated as empty and produces a single one-token piece. Duplicate rows and rows
    with a null id are packed normally. Other columns are ignored. The order of equal-length pieces
    is not guaranteed. Texts are never truncated, and empty input returns no rows.
    """
    id_type = tokenizer.id_type(end_id)

    def tokenize_and_split(batch: pa.RecordBatch) -> Iterator[Columns]:
        ids, doc_offsets = encoder_for(tokenizer.content.value).ids(
            batch["text"], end_id
        )
        piece_offsets = lengths_to_offsets(-(-np.diff(doc_offsets) // capacity))
        doc_indices = offsets_to_row_indices(piece_offsets)
        piece_indices = np.arange(piece_offsets[-1])
        remaining_pieces = piece_offsets[doc_indices + 1] - piece_indices - 1
        token_offsets = np.concatenate(
            [[0], doc_offsets[doc_indices + 1] - capacity * remaining_pieces]
        )
        yield (
            batch["doc_id"].take(doc_indices),
            piece_indices - piece_offsets[doc_indices],
            token_offsets[:-1] - doc_offsets[doc_indices],
            np.diff(token_offsets),
            [
                zlib.crc32(ids[start:end])
                for start, end in pairwise(token_offsets.tolist())
            ],
            *([as_binaries(ids.astype(id_type), token_offsets)] if with_ids else []),
        )

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    packed = place_pieces(
        map_slices(
            texts, tokenize_and_split, _PIECE_SCHEMA + ", ids binary" * with_ids
        ),
        capacity,
    )
    return packed.select(sorted(packed.columns, key=lambda name: name == "ids"))


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add a contiguous, zero-based ``sequence_id`` and an ``offset`` to rows with a ``length``.

    Raises:
        ValueError: If a length is null or outside the range 1 to ``capacity``.
    """
    spark = pieces.sparkSession
    # Materialize the row ids (``ticket``) so that a retried task makes the same assignments.
    staged = stage(
        pieces.select(
            F.struct("*").alias("row"),
            F.col("length").cast("long"),
            F.monotonically_increasing_id().alias("ticket"),
        )
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(staged.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"Every length must be from 1 to {capacity}")

    # Both broadcast tables are bounded by the capacity and task count, not by the corpus size.
    placements = spark.createDataFrame(
        _build_placement_table(plan_sequences(counts, capacity))
    )
    numbered = _number_within_lengths(staged, counts)
    slot_index = F.col("number") - F.col("first_number")
    sequence_id = F.col("first_sequence") + F.expr(
        "(number - first_number) div per_sequence"
    )
    offset = F.col("first_offset") + slot_index % F.col("per_sequence") * F.col(
        "length"
    )
    packed_row = (
        F.col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    return (
        numbered.join(F.broadcast(placements), "length")
        .where(slot_index.between(0, F.col("pieces") - 1))
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate ``pack_documents`` output into ``doc_ids``, ``lengths`` and ``ids`` per sequence."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
        )
    )


def _number_within_lengths(staged: DataFrame, counts: dict[int, int]) -> DataFrame:
    """Add a zero-based row ``number`` per length, salting common lengths to avoid skew."""
    num_partitions = get_shuffle_partitions(staged.sparkSession)
    rows_per_group = sum(counts.values()) // (_GROUPS_PER_TASK * num_partitions) + 1
    lengths = range(max(counts, default=0) + 1)
    groups_per_length = [
        counts.get(length, 0) // rows_per_group + 1 for length in lengths
    ]
    group_counts = F.from_json(F.lit(str(groups_per_length)), "array<long>")
    salt = F.pmod(F.xxhash64("ticket"), group_counts[F.col("length")])
    salted = staged.withColumn("group", salt)
    preceding_rows = F.sum("count").over(
        Window.partitionBy("length").orderBy("group")
    ) - F.col("count")
    group_sizes = salted.groupBy("length", "group").count()
    group_offsets = group_sizes.select(
        "length", "group", preceding_rows.alias("earlier")
    )
    rank_in_group = F.row_number().over(
        Window.partitionBy("length", "group").orderBy("ticket")
    )
    return (
        salted.withColumn("within", rank_in_group)
        .join(F.broadcast(group_offsets), ["length", "group"])
        .select(
            "row", "length", (F.col("earlier") + F.col("within") - 1).alias("number")
        )
    )


def _build_placement_table(plan: list[Pattern]) -> pa.Table:
    """Return the piece number range and starting position for each length in each pattern."""
    rows, assigned, first_sequence = [], Counter(), 0
    for lengths, copies in plan:
        offset = 0
        for length, per_sequence in Counter(lengths).items():
            rows.append(
                (
                    length,
                    assigned[length],
                    per_sequence * copies,
                    per_sequence,
                    first_sequence,
                    offset,
                )
            )
            assigned[length] += per_sequence * copies
            offset += per_sequence * length
        first_sequence += copies
    names = [
        "length",
        "first_number",
        "pieces",
        "per_sequence",
        "first_sequence",
        "first_offset",
    ]
    return pa.table(list(np.array(rows, np.int64).reshape(-1, len(names)).T), names)
