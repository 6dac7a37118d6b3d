"""Skew-tolerant joins between a large fact table and a dimension of unknown size."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillweek.operators.sizing import estimate_num_partitions, usual_tasks
from tillweek.session import get_shuffle_partitions
from tillweek.sources.scratch import stage

# A salted dimension is replicated up to a tenth of the size of the facts, within these limits.
MIN_SALT_BUCKETS = 2
MAX_SALT_BUCKETS = 32

# The Bloom filter uses one 64-bit word for every few keys, capped so that it can be broadcast.
KEYS_PER_FILTER_WORD = 4
MAX_FILTER_WORDS = 2**21

_SALT_COLUMN = "_salt"
_ONE_SIDED_JOINS = ("inner", "left", "left_semi", "left_anti")


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: measured for files, overestimated for derived data."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the size is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def stage_for_size_check(df: DataFrame) -> DataFrame:
    """Stage a derived DataFrame to get its actual size if its estimate is too large to broadcast.

    Spark's estimate for a derived table ignores filters and grouping, and multiplies at joins.
    """
    is_stored_table = df._jdf.queryExecution().optimizedPlan().children().isEmpty()
    return df if is_stored_table or fits_broadcast(df) else stage(df)


def lookup_join(
    facts: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Return a skew-tolerant equivalent of ``facts.join(dimension, on, how)``.

    If the dimension fits after ``stage_for_size_check``, it is broadcast and no facts are shuffled.

    Otherwise it is replicated across salt buckets, and the facts are salted by partition ID. This
    spreads even identical rows, and a retried task picks the same bucket. The salt also gives both
    sides a dedicated shuffle, which lets adaptive query execution split a bucket further.
    """
    if how not in _ONE_SIDED_JOINS:
        raise ValueError(f"how must be one of {_ONE_SIDED_JOINS}, not {how!r}")
    join_keys = [on] if isinstance(on, str) else list(on)
    dimension = stage_for_size_check(dimension)
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), join_keys, how)
    return _salted_join(
        facts, dimension, join_keys, how, _choose_salt_buckets(facts, dimension)
    )


def _salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    join_keys: Sequence[str],
    how: str,
    num_buckets: int,
) -> DataFrame:
    salted_facts, salted_dim = _add_salt(facts, dimension, num_buckets)
    return salted_facts.join(salted_dim, [*join_keys, _SALT_COLUMN], how).drop(
        _SALT_COLUMN
    )


def _add_salt(
    facts: DataFrame, dimension: DataFrame, num_buckets: int
) -> tuple[DataFrame, DataFrame]:
    salted_facts = facts.withColumn(_SALT_COLUMN, F.spark_partition_id() % num_buckets)
    salted_dim = dimension.withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
    )
    return salted_facts, salted_dim


def _choose_salt_buckets(facts: DataFrame, dimension: DataFrame) -> int:
    if facts.isStreaming:
        return MAX_SALT_BUCKETS
    target_buckets = (
        estimate_size_bytes(facts) // 10 // max(estimate_size_bytes(dimension), 1)
    )
    return max(MIN_SALT_BUCKETS, min(target_buckets, MAX_SALT_BUCKETS))


def selective_semi_join(facts: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi join on all columns of ``keys``, optimized for when few facts match."""
    return _selective_join(facts, stage_for_size_check(keys), "left_semi")


def selective_anti_join(facts: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti join on all columns of ``keys``, optimized for when few facts match."""
    return _selective_join(facts, stage_for_size_check(keys), "left_anti")


def _selective_join(facts: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Like ``lookup_join``, but avoid shuffling facts that cannot match any key."""
    key_types_match = facts.select(keys.columns).dtypes == keys.dtypes
    if fits_broadcast(keys) or not key_types_match:
        return lookup_join(facts, keys, keys.columns, how)
    candidates, unmatched = _split_by_bloom_filter(facts, keys)
    joined = _salted_join(candidates, keys, keys.columns, how, MIN_SALT_BUCKETS)
    return joined.unionByName(unmatched) if how == "left_anti" else joined


def _split_by_bloom_filter(
    facts: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split the facts into possible matches and definite non-matches using a Bloom filter.

    A saturated filter yields more false positives, but never a false negative.
    """
    num_words = min(keys.count() // KEYS_PER_FILTER_WORD + 1, MAX_FILTER_WORDS)
    key_hash = F.xxhash64(*keys.columns)
    bit_positions = (
        F.shiftright("_code", 6 * n).bitwiseAND(63).cast("int") for n in range(4)
    )
    one = F.lit(1).cast("long")
    bits = reduce(
        Column.bitwiseOR, (F.call_function("shiftleft", one, n) for n in bit_positions)
    )
    word_index = F.shiftrightunsigned("_code", 24) % num_words
    by_word = keys.select(key_hash.alias("_code")).groupBy(word_index.alias("_word"))
    masks = F.broadcast(stage(by_word.agg(F.bit_or(bits).alias("_mask"))))
    probed = facts.withColumn("_code", key_hash).join(
        masks, word_index == F.col("_word"), "left"
    )
    may_match = F.col("_mask").bitwiseAND(bits).eqNullSafe(bits)
    candidates = probed.where(may_match)
    unmatched = probed.where(~may_match)
    return candidates.select(facts.columns), unmatched.select(facts.columns)


def flag_known_keys(
    facts: DataFrame, master: DataFrame, key: str, flag: str
) -> DataFrame:
    """Add ``flag``, true if the row's key is in ``master``. Duplicate master keys add no rows."""
    known_keys = master.select(key).distinct().withColumn(flag, F.lit(True))
    return _join_distinct_keys(facts, stage_for_size_check(known_keys), key).withColumn(
        flag, F.col(flag).isNotNull()
    )


def _join_distinct_keys(
    facts: DataFrame, distinct_keys: DataFrame, key: str
) -> DataFrame:
    """Like ``lookup_join``, but fall back to a shuffled hash join to avoid sorting the facts.

    Distinct keys distribute evenly, so enough partitions keep each hash table small at any scale.
    """
    if fits_broadcast(distinct_keys):
        return lookup_join(facts, distinct_keys, key)
    spark = facts.sparkSession
    num_buckets = _choose_salt_buckets(facts, distinct_keys)
    salted_facts, salted_keys = _add_salt(facts, distinct_keys, num_buckets)
    num_partitions = estimate_num_partitions(spark, distinct_keys.count() * num_buckets)
    if num_partitions > usual_tasks(spark):
        salted_keys = salted_keys.repartition(
            max(num_partitions, get_shuffle_partitions(spark)), key, _SALT_COLUMN
        )
    return salted_facts.join(
        salted_keys.hint("shuffle_hash"), [key, _SALT_COLUMN], "left"
    ).drop(_SALT_COLUMN)


def filter_known_keys(facts: DataFrame, master: DataFrame, key: str) -> DataFrame:
    """Return the facts whose key is in ``master``. Duplicate master keys add no rows."""
    return lookup_join(facts, master.select(key).distinct(), key, "left_semi")


def prune_unknown_keys(facts: DataFrame, master: DataFrame, key: str) -> DataFrame:
    """Drop facts that a later inner join with ``master`` would drop, if that needs no shuffle."""
    keys = master.select(key)
    return (
        facts.join(F.broadcast(keys), key, "left_semi")
        if fits_broadcast(keys)
        else facts
    )
