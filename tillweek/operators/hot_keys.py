"""Detect hot keys that have too many rows for one task, and salt only those keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillweek.operators.joins import fits_broadcast, stage_for_size_check

HASH_BUCKETS = 4096
MAX_ROWS_PER_KEY = 200_000
HOT_KEY_SALT_BUCKETS = 32
KEY_PART_COLUMN = "key_part"
NUM_BANDS = 8

# Random variation stays within this many median absolute deviations (about 5 standard deviations).
_SKEW_THRESHOLD_STDDEVS = 7.5


def key_bucket(key: Sequence[str]) -> Column:
    """Return the key's hash bucket. Buckets fill evenly unless one contains a hot key."""
    return F.pmod(F.xxhash64(*key), F.lit(HASH_BUCKETS))


def find_skewed_buckets(counts: Mapping[int, int], max_rows: int) -> list[int]:
    """Return buckets that exceed the median size by more than both ``max_rows`` and random noise.

    In a very large table, bucket sizes differ by millions of rows even without hot keys.
    """
    sizes = [counts.get(bucket, 0) for bucket in range(HASH_BUCKETS)]
    median_size = median(sizes)
    noise = _SKEW_THRESHOLD_STDDEVS * median(abs(size - median_size) for size in sizes)
    return [
        bucket
        for bucket, size in counts.items()
        if size - median_size > max(max_rows, noise)
    ]


def in_skewed_bucket(
    key: Sequence[str], counts: Mapping[int, int], max_rows: int
) -> Column | None:
    """Like ``find_hot_keys``, but use precomputed row counts per ``key_bucket``."""
    skewed_buckets = find_skewed_buckets(counts, max_rows)
    return key_bucket(key).isin(skewed_buckets) if skewed_buckets else None


def find_hot_keys(
    df: DataFrame, key: Sequence[str], max_rows: int = MAX_ROWS_PER_KEY
) -> Column | None:
    """Return a predicate matching keys with well over ``max_rows`` rows, or None if there are none.

    Counting by bucket needs a scan but almost no shuffle. The predicate also matches ordinary
    keys that share a bucket with a hot key.
    """
    return in_skewed_bucket(
        key, dict(df.groupBy(key_bucket(key)).count().collect()), max_rows
    )


@dataclass(frozen=True)
class KeyPartitioner:
    """Repartitions by ``key`` once, so several aggregations and a join can share the shuffle.

    Keys matching ``is_hot`` are salted, with the salt stored in ``KEY_PART_COLUMN``.
    """

    key: str
    is_hot: Column | None = None

    @property
    def part_columns(self) -> list[str]:
        """Columns besides the key that later steps must keep and group by to avoid a shuffle."""
        return [] if self.is_hot is None else [KEY_PART_COLUMN]

    def shuffle(self, facts: DataFrame, salt_by: str) -> DataFrame:
        """Repartition the facts by key, salting hot keys with a hash of ``salt_by``."""
        if self.is_hot is not None:
            salt = F.pmod(F.hash(salt_by), F.lit(HOT_KEY_SALT_BUCKETS))
            facts = facts.withColumn(
                KEY_PART_COLUMN, F.when(self.is_hot, salt).otherwise(0)
            )
        return facts.repartition(self.key, *self.part_columns)

    def join(self, facts: DataFrame, dimension: DataFrame) -> DataFrame:
        """Inner join already partitioned facts to a dimension without reshuffling the facts."""
        dimension = stage_for_size_check(dimension)
        if fits_broadcast(dimension):
            return facts.join(F.broadcast(dimension), self.key).drop(KEY_PART_COLUMN)
        return facts.join(self._copies(dimension), [self.key, *self.part_columns]).drop(
            KEY_PART_COLUMN
        )

    def _copies(self, dimension: DataFrame) -> DataFrame:
        """Replicate each dimension row once per salt value of its key."""
        if self.is_hot is None:
            return dimension
        max_salt = F.when(self.is_hot, HOT_KEY_SALT_BUCKETS - 1).otherwise(0)
        return dimension.withColumn(
            KEY_PART_COLUMN, F.explode(F.sequence(F.lit(0), max_salt))
        )


@dataclass(frozen=True, kw_only=True)
class BandedPartitioner(KeyPartitioner):
    """A partitioner for facts that need many tasks. ``KEY_PART_COLUMN`` holds the partition ID.

    ``band`` assigns each fact to one of ``NUM_BANDS`` bands, each hashed by key over ``width``
    tasks. A table partitioned along the bands gets ``width`` files per partition, not one per task.
    """

    band: Column
    width: int

    @property
    def part_columns(self) -> list[str]:
        """Columns besides the key that later steps must keep and group by to avoid a shuffle."""
        return [KEY_PART_COLUMN]

    def shuffle(self, facts: DataFrame, salt_by: str) -> DataFrame:
        """Repartition the facts by band and key, salting hot keys with a hash of ``salt_by``."""
        return self._deal(facts, self.band, F.pmod(F.hash(salt_by), self._splits()))

    def _copies(self, dimension: DataFrame) -> DataFrame:
        indices = F.sequence(F.lit(0), self._splits() * NUM_BANDS - 1)
        index = F.col(KEY_PART_COLUMN)
        replicated = dimension.withColumn(KEY_PART_COLUMN, F.explode(indices))
        partitioned = self._deal(
            replicated, index % NUM_BANDS, F.floor(index / NUM_BANDS)
        )
        return partitioned.hint("shuffle_hash")

    def _splits(self) -> Column:
        if self.is_hot is None:
            return F.lit(1)
        return F.when(self.is_hot, min(HOT_KEY_SALT_BUCKETS, self.width)).otherwise(1)

    def _deal(self, df: DataFrame, band: Column, salt: Column) -> DataFrame:
        partition_id = band * self.width + F.pmod(
            F.hash(self.key).cast("long") + salt, F.lit(self.width)
        )
        assigned = df.withColumn(KEY_PART_COLUMN, partition_id.cast("int"))
        return assigned.repartitionById(NUM_BANDS * self.width, KEY_PART_COLUMN)
