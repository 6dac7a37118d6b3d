"""Store a tokenized corpus as binary shards that a trainer can memory-map.

The token IDs of all documents are concatenated in ascending ``doc_id`` order and split into shard
files at document boundaries. Each shard has the following little-endian layout::

    token IDs    2 bytes each, or 4 if the vocabulary requires it
    offsets      Elias-Fano: the start offset of each document, plus the final end offset
    doc IDs      Elias-Fano, relative to the shard's first doc_id
    footer       48 bytes, see ``_FOOTER``

Together, the two indexes take about two bytes per document, compared with sixteen uncompressed.

Each task attempt writes to unique file names. A manifest, published atomically at the end, lists
the files from successful attempts along with their global token offsets.
"""

from __future__ import annotations

import struct
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillweek.llm.arrays import (
    as_binaries,
    as_lists,
    lengths_to_offsets,
    find_run_starts,
)
from tillweek.llm.corpus import DOCUMENT_KEY, document_key_columns
from tillweek.llm.elias_fano import EliasFano
from tillweek.llm.tasks import Columns, map_partitions, map_slices, working_stages
from tillweek.llm.tokenizing import TokenizerFile, encoder_for
from tillweek.operators.running import with_running_totals
from tillweek.session import get_shuffle_partitions
from tillweek.sources.published import PublishedTable
from tillweek.sources.storage import StoragePath

MAGIC = b"TOKENEF1"
SHARD_TOKENS = 2**28

# Building or loading a shard's indexes uses about 100 bytes of memory per document.
SHARD_DOCUMENTS = 2**19

_TOKENS_PER_READ = 2**20

# Token count, first doc_id, bytes per token, offset index bytes, doc ID index bytes, magic.
_FOOTER = struct.Struct("<QqQQQ8s")
_MANIFEST_SCHEMA = "task int, shard int, file string, n_tokens long, first_doc_id long, last_doc_id long"


def write_token_files(
    documents: DataFrame,
    directory: str,
    tokenizer: TokenizerFile,
    eos_id: int | None,
    shard_tokens: int = SHARD_TOKENS,
    shard_documents: int = SHARD_DOCUMENTS,
) -> DataFrame:
    """Tokenize ``documents``, overwrite the token files in ``directory`` and return the manifest.

    Each ``text`` is encoded in full and followed by ``eos_id``; null text is treated as empty. All
    rows are written, including duplicates. Rows with the same ``doc_id`` are ordered by text hash,
    and null IDs sort last. Other columns are ignored. A shard is closed at the end of its
    partition, or soon after reaching ``shard_tokens`` tokens or ``shard_documents`` documents.
    Empty input produces an empty manifest.
    """
    spark = documents.sparkSession
    output_path = StoragePath(spark, directory)
    root = output_path.qualified()
    batch_name = f"shards-{uuid4().hex}"
    id_type = tokenizer.id_type(eos_id or 0)

    def has_capacity(writer: _ShardWriter) -> bool:
        return writer.n_tokens < shard_tokens and writer.n_documents < shard_documents

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder = encoder_for(tokenizer.content.value)
        partition_id = TaskContext.get().partitionId()
        encoded = (
            (batch["doc_id"], *encoder.ids(batch["text"], eos_id)) for batch in batches
        )
        for shard_id, first_batch in enumerate(encoded):
            file_name = (
                f"{batch_name}/{partition_id:06d}-{shard_id:04d}-{uuid4().hex}.tokens"
            )
            with _ShardWriter(f"{root}/{file_name}", id_type) as writer:
                writer.add(*first_batch)
                while has_capacity(writer) and (next_batch := next(encoded, None)):
                    writer.add(*next_batch)
                doc_id_range = writer.finish()
            yield [
                [value]
                for value in (
                    partition_id,
                    shard_id,
                    file_name,
                    writer.n_tokens,
                    *doc_id_range,
                )
            ]

    # Salt with the source partition ID so that duplicate rows don't all land in one task.
    sort_keys = [F.col("doc_id").isNull(), *DOCUMENT_KEY, "origin"]
    keyed_df = documents.select(
        F.col("doc_id").cast("long"),
        "text",
        *document_key_columns(),
        F.spark_partition_id().alias("origin"),
    )
    sorted_df = (
        keyed_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    with working_stages(spark):
        shards = map_partitions(sorted_df, write_shards, _MANIFEST_SCHEMA).withColumn(
            "corpus", F.lit(0)
        )
        manifest = with_running_totals(
            shards, ["corpus"], ["task", "shard"], ["n_tokens"]
        ).select(
            "file",
            (F.col("running_n_tokens") - F.col("n_tokens")).alias("start"),
            "n_tokens",
            "first_doc_id",
            "last_doc_id",
        )
        PublishedTable(spark, directory).replace(manifest)
    return PublishedTable(spark, directory).read()


def read_token_files(
    spark: SparkSession,
    directory: str,
    doc_ids: tuple[int, int] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read token files as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    If ``doc_ids`` is given, only documents in that inclusive range are read. ``ids`` is an integer
    array or, if ``packed`` is set, a binary value of little-endian unsigned 32-bit integers.
    """
    root = StoragePath(spark, directory).qualified()
    shards = PublishedTable(spark, directory).read()
    if doc_ids:
        min_id, max_id = doc_ids
        shards = shards.where(
            (shards.last_doc_id >= min_id) & (shards.first_doc_id <= max_id)
        )

    def read_shards(batch: pa.RecordBatch) -> Iterator[Columns]:
        for shard in batch.to_pylist():
            for batch_doc_ids, offsets, token_ids in _read_shard(
                f"{root}/{shard['file']}", doc_ids
            ):
                doc_tokens = (as_binaries if packed else as_lists)(
                    token_ids.astype("<i4"), offsets - offsets[0]
                )
                yield batch_doc_ids, shard["start"] + offsets[:-1], np.diff(
                    offsets
                ), doc_tokens

    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    repartitioned_df = shards.select("file", "start").repartition(
        get_shuffle_partitions(spark)
    )
    return map_slices(repartitioned_df, read_shards, schema)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI, which is not percent-encoded, to a PyArrow filesystem and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


class _ShardWriter:
    """Streams token IDs to a shard file, buffering only document IDs and lengths."""

    def __init__(self, uri: str, id_type: np.dtype) -> None:
        filesystem, path = _resolve_filesystem(uri)
        filesystem.create_dir(path.rpartition("/")[0])
        self._file = filesystem.open_output_stream(path, compression=None)
        self._id_type = id_type
        self._doc_ids: list[np.ndarray] = []
        self._lengths: list[np.ndarray] = []
        self.n_tokens = self.n_documents = 0

    def __enter__(self) -> _ShardWriter:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._file.close()

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        self._file.write(token_ids.astype(self._id_type).tobytes())
        self._doc_ids.append(doc_ids.drop_null().to_numpy().copy())
        self._lengths.append(np.diff(offsets))
        self.n_tokens += len(token_ids)
        self.n_documents += len(doc_ids)

    def finish(self) -> tuple[int | None, int | None]:
        """Write the indexes and the footer, and return the first and last ``doc_id``."""
        doc_ids = np.concatenate(self._doc_ids)
        first_id, last_id = doc_ids[[0, -1]].tolist() if len(doc_ids) else (None, None)
        offset_index = EliasFano.encode(
            lengths_to_offsets(np.concatenate(self._lengths))
        ).to_bytes()
        doc_id_index = EliasFano.encode(doc_ids - (first_id or 0)).to_bytes()
        sizes = self._id_type.itemsize, len(offset_index), len(doc_id_index)
        footer = _FOOTER.pack(self.n_tokens, first_id or 0, *sizes, MAGIC)
        self._file.write(offset_index + doc_id_index + footer)
        return first_id, last_id


def _read_shard(
    uri: str, doc_ids: tuple[int, int] | None
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield batches of document IDs, token offsets within the shard, and token IDs."""
    filesystem, path = _resolve_filesystem(uri)
    with filesystem.open_input_file(path) as file:
        footer = file.read_at(_FOOTER.size, max(file.size() - _FOOTER.size, 0))
        if len(footer) < _FOOTER.size or not footer.endswith(MAGIC):
            raise ValueError(f"{uri} is not a complete token file")
        n_tokens, base_id, width, offset_index_size, doc_id_index_size, _ = (
            _FOOTER.unpack(footer)
        )
        indexes = file.read_at(offset_index_size + doc_id_index_size, n_tokens * width)
        offset_index = EliasFano.from_bytes(indexes[:offset_index_size])
        doc_id_index = EliasFano.from_bytes(indexes[offset_index_size:])
        start, stop = 0, len(offset_index) - 1
        if doc_ids:
            min_id, max_id = (doc_id - base_id for doc_id in doc_ids)
            start, stop = bisect_left(doc_id_index, min_id), bisect_right(
                doc_id_index, max_id
            )
        offsets = offset_index.select(start, stop + 1).astype(np.int64)
        selected_ids = pa.array(
            doc_id_index.select(start, min(stop, len(doc_id_index))).astype(np.int64)
            + base_id
        )
        selected_ids = pa.concat_arrays(
            [selected_ids, pa.nulls(stop - start - len(selected_ids), pa.int64())]
        )
        for begin, end in pairwise(
            [*find_run_starts(offsets[:-1] // _TOKENS_PER_READ), stop - start]
        ):
            content = file.read_at(
                (offsets[end] - offsets[begin]) * width, offsets[begin] * width
            )
            yield selected_ids[begin:end], offsets[begin : end + 1], np.frombuffer(
                content, f"<u{width}"
            )
