"""Cluster near-duplicate documents with an exact Jaccard similarity join on word shingles.

Sets are compared in tiles within a size band, where bitmap signatures give an upper bound on each
overlap before the sorted arrays are intersected. Three steps limit the number and size of the tiles
without introducing false negatives:

1. Prune documents with too many corpus-unique shingles to match any other document. A sample of the
   shingles is enough to rule out most of a corpus. Identical sets are deduplicated into one *node*.
2. With shingles sorted by ascending frequency, two matching sets must share a prefix shingle (the
   prefix filter of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
   Each such shingle has a leader node per band, and nodes with the same leader form a *group*.
3. Partition each group into tiles of bounded size and replicate the leader to every tile. This
   usually connects a large group of near duplicates. Only nodes that remain outside the group's
   largest component are compared with its other tiles.

Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillweek.functions.columns import all_of
from tillweek.llm.arrays import as_lists, flatten_lists
from tillweek.llm.corpus import (
    DOCUMENT_KEY,
    nest_with_document_key,
    document_key_columns,
    join_by_document,
)
from tillweek.llm.shingles import Tile, hash_shingle_sets, build_shingle_sets
from tillweek.llm.tasks import Columns, map_groups, map_slices, working_stages
from tillweek.operators.graph import connected_components
from tillweek.operators.joins import lookup_join
from tillweek.sources.scratch import release, stage, temporary_stages

SHINGLE_WORDS = 5
MIN_PERCENT = 75

# Target number of sets per tile side, reduced when they would exceed the shingle limit.
SETS_PER_TILE = 256
SHINGLES_PER_TILE = 2**20

_GROUP_KEY = ("leader", "band")
_TILE_KEY = (*_GROUP_KEY, "left_part", "right_part")
_SET_SUMMARY_SCHEMA = "doc long, variant long, doc_id long, n_shingles long, digest binary, probes array<long>"

# Probes are truncated to 48 bits. A collision can only pass an extra candidate to the exact steps.
_PROBE_MASK = 2**48 - 1


def link_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    sets_per_tile: int = SETS_PER_TILE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and the near-duplicate ``component_id`` for each row.

    A document's shingle set holds the distinct ``shingle_words``-word n-grams of its ``text``, with
    ASCII letters lowercased. A shorter document has one shingle of all its words. Two documents
    match if their Jaccard similarity is at least ``min_percent`` percent. ``component_id`` is the
    smallest id in the connected component.

    Null texts and texts without words have no shingles and never match. Every row is returned,
    including duplicates. Null ids sort last, so ``component_id`` is null only if every id in the
    component is null. Other columns are ignored. Texts are never truncated, and empty input returns
    no rows.
    """
    components = _find_components(documents, shingle_words, min_percent, sets_per_tile)
    return components.select(
        "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """Keep one row, with all its columns, per component of ``link_near_duplicates``.

    The row with the smallest id is kept, with ties broken by a hash of the text. Rows without words
    never match, so they are all kept.
    """
    with temporary_stages() as stages:
        components = _find_components(
            documents, shingle_words, min_percent, SETS_PER_TILE
        )
        is_first = all_of(F.col(name) == F.col("first")[name] for name in DOCUMENT_KEY)
        duplicate_keys = (
            components.where(F.col("n_shingles") > 0)
            .groupBy(*DOCUMENT_KEY, is_first.alias("is_first"))
            .count()
            .where(~F.col("is_first") | (F.col("count") > 1))
        )
        duplicate_keys = stages.keep(stage(duplicate_keys))
    deduplicated = join_by_document(
        nest_with_document_key(documents), duplicate_keys, "left_anti"
    )
    if not (canonical_keys := duplicate_keys.where("is_first")).isEmpty():
        copies = lookup_join(
            nest_with_document_key(documents), canonical_keys, DOCUMENT_KEY, "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            copies.dropDuplicates(list(DOCUMENT_KEY))
        )
    return deduplicated.select("row.*")


def _find_components(
    documents: DataFrame, shingle_words: int, min_percent: int, sets_per_tile: int
) -> DataFrame:
    """Return each row's ``DOCUMENT_KEY``, ``doc_id``, ``n_shingles`` and canonical row ``first``."""
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "A shingle needs at least one word, and the percentage is from 1 to 100"
        )
    with working_stages(documents.sparkSession) as stages:
        texts = documents.select(
            *document_key_columns(), F.col("doc_id").cast("long"), "text"
        )
        screened = _screen_candidates(texts, shingle_words, min_percent)
        doc_ref = F.struct(*DOCUMENT_KEY, "doc_id")
        distinct_sets = screened.where(F.col("digest").isNotNull()).groupBy("digest")
        nodes = stage(
            distinct_sets.agg(F.min("row").alias("node"), F.min(doc_ref).alias("first"))
        )
        sets = stage(_load_shingle_sets(nodes, texts, shingle_words))
        roots = _link_groups(
            _build_candidate_groups(sets, min_percent), sets, min_percent, sets_per_tile
        )
        relabelled = stage(_relabel(nodes, "node", roots))
        canonical_docs = relabelled.groupBy("node").agg(F.min("first").alias("first"))
        by_digest = lookup_join(relabelled.drop("first"), canonical_docs, "node").drop(
            "node"
        )
        candidates = lookup_join(
            screened.where(F.col("digest").isNotNull()), by_digest, "digest"
        )
        singletons = screened.where(F.col("digest").isNull()).withColumn(
            "first", doc_ref
        )
        return stages.keep(
            stage(candidates.unionByName(singletons).drop("digest", "row"))
        )


def _screen_candidates(
    texts: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Assign row ids and a shingle set ``digest``, which is null for rows that cannot match.

    Probes are the shingles in a fixed hash range, so their corpus-wide counts are exact.
    """
    probe_fraction = min(1.5 * (100 - min_percent) / 100, 1.0)

    def summarize_sets(batch: pa.RecordBatch) -> Iterator[Columns]:
        shingles, offsets = build_shingle_sets(batch["text"], shingle_words)
        probe_indices = np.flatnonzero(
            shingles.view(np.uint64) >> 48 < probe_fraction * 2**16
        )
        probes = as_lists(
            shingles[probe_indices] & _PROBE_MASK,
            np.searchsorted(probe_indices, offsets),
        )
        yield *batch.columns[:-1], np.diff(offsets), hash_shingle_sets(
            shingles, offsets
        ), probes

    summaries = map_slices(texts, summarize_sets, _SET_SUMMARY_SCHEMA)
    indexed = stage(summaries.withColumn("row", F.monotonically_increasing_id()))
    unique_probe_counts = (
        indexed.select("row", F.explode("probes").alias("probe"))
        .groupBy("probe")
        .agg(F.min("row").alias("row"), F.count("*").alias("owners"))
        .where(F.col("owners") == 1)
        .groupBy("row")
        .agg(F.count("*").alias("private"))
    )
    size = F.col("n_shingles")
    is_candidate = (size > 0) & (
        100 * (size - F.coalesce("private", F.lit(0))) >= min_percent * size
    )
    screened = stage(
        indexed.drop("probes")
        .join(unique_probe_counts.hint("shuffle_hash"), "row", "left")
        .withColumn("digest", F.when(is_candidate, F.col("digest")))
        .drop("private")
    )
    release(indexed)
    return screened


def _load_shingle_sets(
    nodes: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    """Return each ``node`` and its sorted ``shingles``, recomputed from its first document."""

    def shingle_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        yield batch["node"], as_lists(*build_shingle_sets(batch["text"], shingle_words))

    distinct_docs = texts.select(*DOCUMENT_KEY, "text").dropDuplicates(
        list(DOCUMENT_KEY)
    )
    node_texts = join_by_document(
        distinct_docs, nodes.select("node", "first.doc", "first.variant")
    )
    return map_slices(
        node_texts.select("node", "text"),
        shingle_batch,
        "node long, shingles array<long>",
    )


def _size_band(size: Column) -> Column:
    """Bucket a set size by its bit length."""
    return F.length(F.bin(size))


def _build_prefixes(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return each node's rarest shared shingles for every band that could hold a smaller match.

    ``rest`` is the suffix length from the current shingle, an upper bound on the overlap with a set
    that shares no rarer shingle. ``host`` marks nodes that can be the smaller set in a match on
    this shingle.
    """
    postings = sets.select(
        "node", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle")
    )
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("sets"))
        .where(F.col("sets") > 1)
    )
    size = F.col("size").cast("long")
    suffix_length = F.col("rest").cast("long")
    min_overlap = F.expr(f"(size * {min_percent:d}L + 99) div 100")
    prefix_length = (F.size("shared") - min_overlap + 1).cast("int")
    by_frequency = F.sort_array(F.collect_list(F.struct("sets", "shingle")))["shingle"]
    prefixes = stage(
        lookup_join(postings, shared_shingles, "shingle", "inner")
        .groupBy("node", "size")
        .agg(by_frequency.alias("shared"), (F.sum("sets") / size).alias("typicality"))
        .where(F.size("shared") >= min_overlap)
        .select(
            "node",
            "size",
            "typicality",
            F.size("shared").alias("n_shared"),
            F.slice("shared", 1, prefix_length).alias("prefix"),
        )
    )
    can_be_smaller = (F.col("band") == _size_band(size)) & (
        (100 + min_percent) * suffix_length >= 2 * min_percent * size
    )
    return (
        prefixes.withColumn(
            "band", F.explode(F.sequence(_size_band(min_overlap), _size_band(size)))
        )
        .select("*", F.posexplode("prefix").alias("place", "shingle"))
        .withColumn("rest", F.col("n_shared") - F.col("place"))
        .select(
            "shingle",
            "band",
            "node",
            size,
            suffix_length,
            "typicality",
            can_be_smaller.alias("host"),
        )
    )


def _build_candidate_groups(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return ``leader``, ``band`` and ``node`` so that any two matching nodes share a group."""
    prefixes = _build_prefixes(sets, min_percent)
    can_be_smaller = F.col("host")
    leader_node = F.max(F.when(can_be_smaller, F.struct("typicality", "node")))["node"]
    leaders = (
        prefixes.groupBy("shingle", "band")
        .agg(
            leader_node.alias("leader"),
            F.min(F.when(can_be_smaller, F.col("size"))).alias("least_size"),
        )
        .where(F.col("leader").isNotNull())
    )
    can_match = (100 + min_percent) * F.col("rest") >= min_percent * (
        F.col("size") + F.col("least_size")
    )
    with_leaders = lookup_join(prefixes, leaders, ["shingle", "band"], "inner")
    candidates = with_leaders.where(can_match & (F.col("node") != F.col("leader")))
    return stage(candidates.select(*_GROUP_KEY, "node").distinct())


def _num_parts(num_sets: Column, sets_per_tile: int) -> Column:
    """Return the number of partitions needed for ``num_sets`` sets in the row's size band."""
    max_sets = F.greatest(
        F.floor(SHINGLES_PER_TILE / F.pow(F.lit(2), "band")), F.lit(1)
    )
    return F.ceil(num_sets / F.least(max_sets, F.lit(sets_per_tile)))


def _part(num_parts_col: str) -> Column:
    return F.pmod(F.xxhash64("node", *_GROUP_KEY), F.col(num_parts_col))


def _link_groups(
    candidates: DataFrame, sets: DataFrame, min_percent: int, sets_per_tile: int
) -> DataFrame:
    """Return ``node`` and ``root`` for every node connected to one with a smaller id."""
    part_counts = stage(
        candidates.groupBy(*_GROUP_KEY).agg(
            _num_parts(F.count("*"), sets_per_tile).alias("parts")
        )
    )
    all_parts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    leaders = part_counts.select(
        "*", F.col("leader").alias("node"), all_parts.alias("right_part")
    )
    partitioned = lookup_join(candidates, part_counts, _GROUP_KEY, "inner").withColumn(
        "right_part", _part("parts")
    )
    members = stage(partitioned.unionByName(leaders).withColumn("label", F.col("node")))
    self_join_columns = {
        "left_part": F.col("right_part"),
        "side": F.lit(None).cast("int"),
    }
    self_join_tiles = members.withColumns(self_join_columns)
    roots = connected_components(
        _link_tiles(self_join_tiles, sets, min_percent), "label", "merged"
    )

    multipart_members = members.where(
        (F.col("parts") > 1) & (F.col("node") != F.col("leader"))
    )
    if multipart_members.isEmpty():
        return roots
    residual_tiles = stage(
        _build_residual_tiles(
            stage(_relabel(multipart_members, "label", roots)), sets_per_tile
        )
    )
    if residual_tiles.isEmpty():
        return roots
    residual_roots = connected_components(
        _link_tiles(residual_tiles, sets, min_percent), "label", "merged"
    )
    return _relabel(roots, "root", residual_roots).unionByName(residual_roots)


def _build_residual_tiles(members: DataFrame, sets_per_tile: int) -> DataFrame:
    """Build tiles comparing nodes outside a group's largest component with the whole group."""
    component_sizes = members.groupBy(*_GROUP_KEY, "label").count()
    residual_count = F.sum("count") - F.max("count")
    residual_groups = (
        component_sizes.groupBy(*_GROUP_KEY)
        .agg(
            F.max(F.struct("count", "label"))["label"].alias("largest"),
            _num_parts(residual_count, sets_per_tile).alias("left_parts"),
        )
        .where(F.col("left_parts") > 0)
    )
    members = lookup_join(members, residual_groups, _GROUP_KEY, "inner")
    left = (
        members.where(F.col("label") != F.col("largest"))
        .withColumns({"left_part": _part("left_parts"), "side": F.lit(0)})
        .withColumn("right_part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    )
    right = members.withColumn("side", F.lit(1)).withColumn(
        "left_part", F.explode(F.sequence(F.lit(0), F.col("left_parts") - 1))
    )
    return left.unionByName(right)


def _link_tiles(tiles: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Return (``label``, ``merged``) edges that span the matches in each tile.

    Side 0 is compared with side 1. If ``side`` is null, all sets in the tile are compared.
    """

    def link_batch(batch: pa.RecordBatch, tile_starts: np.ndarray) -> Iterator[Columns]:
        shingles, offsets = flatten_lists(batch["shingles"])
        labels = batch["label"].to_numpy()
        sides = batch["side"].to_pylist()
        merged = []
        for start, stop in pairwise([*tile_starts.tolist(), batch.num_rows]):
            tile_offsets = offsets[start : stop + 1]
            tile = Tile(
                shingles[tile_offsets[0] : tile_offsets[-1]],
                tile_offsets - tile_offsets[0],
            )
            num_left = None if sides[start] is None else sides[start:stop].count(0)
            merged.append(tile.merge_labels(labels[start:stop], num_left, min_percent))
        merged = np.concatenate(merged)
        yield labels[labels != merged], merged[labels != merged]

    with_shingles = tiles.select(*_TILE_KEY, "side", "node", "label").join(
        sets.hint("merge"), "node"
    )
    return map_groups(
        with_shingles,
        _TILE_KEY,
        ["side", "node"],
        link_batch,
        "label long, merged long",
    )


def _relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` by its root, if it has one."""
    with_roots = lookup_join(df, roots.toDF(column, "new_label"), column)
    return with_roots.withColumn(column, F.coalesce("new_label", column)).select(
        df.columns
    )
