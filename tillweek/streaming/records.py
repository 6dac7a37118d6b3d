"""Streaming queries whose output is about as large as their input.

They use the target table as their state. A state store would keep a second copy of it on the
executors indefinitely, and would shuffle every duplicate of a row to the same task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillweek.functions.columns import not_null, fill_null, positive
from tillweek.operators.changes import DELETE, UPSERT, get_latest_changes
from tillweek.operators.grouping import aggregate_in_bounded_partitions
from tillweek.plans.ingest.restatements import RESTATEMENTS
from tillweek.plans.selections import LISTING_KEY
from tillweek.sources.batches import (
    COMPACT_AFTER_BATCHES,
    get_parts_to_compact,
    part_name,
    filter_parts_by_group,
)
from tillweek.sources.published import PublishedTable
from tillweek.sources.schemas import SALE_COLUMNS
from tillweek.sources.scratch import create_scratch_folder, stage
from tillweek.streaming.source import stream_table
from tillweek.streaming.tables import (
    StreamingTable,
    MergedTable,
    part_by_date,
    collect_distinct_parts,
)

# Sales of a barcode in a store belong to one streak if they are at most this many days apart.
MAX_GAP_DAYS = 28

_BUCKETS_PER_DIMENSION = 1024


class DistinctRecords(StreamingTable):
    """Point-of-sale records, deduplicated on all columns except ``load_ts``.

    Records are partitioned by sale date. A batch reads and appends to only the partitions for its
    own dates, and compacts any of them that have accumulated ``compact_after`` appends.
    """

    def __init__(
        self, pos: DataFrame, folder: str, compact_after: int = COMPACT_AFTER_BATCHES
    ) -> None:
        super().__init__(pos.select(*SALE_COLUMNS), folder)
        self._compact_after = compact_after

    def _store(self, df: DataFrame, batch_id: int) -> None:
        group, to_compact = part_by_date("fisc_dt"), []
        flagged_df = df.withColumn("is_new", F.lit(True))
        if self._table.exists():
            affected_parts = filter_parts_by_group(
                collect_distinct_parts(df, group), self._table.parts()
            )
            existing_df = _filter_to_batch_buckets(
                df, self._table.read_parts(affected_parts)
            )
            to_compact = get_parts_to_compact(affected_parts, self._compact_after)
            flagged_df = flagged_df.unionByName(
                existing_df.select(*SALE_COLUMNS, F.lit(False).alias("is_new"))
            )
        key = list(dict.fromkeys(["fisc_dt", "sold_to_nbr", *SALE_COLUMNS]))
        deduped_df = aggregate_in_bounded_partitions(
            flagged_df, key, [F.bool_and("is_new").alias("is_new")], in_order=True
        )
        output_df = deduped_df.where("is_new").select(*SALE_COLUMNS)
        if to_compact:
            output_df = output_df.unionByName(self._table.read_parts(to_compact))
        part = part_name(group, batch_id)
        self._table.put(
            output_df, part, to_compact, {"batch": batch_id}, gather=bool(to_compact)
        )


def _filter_to_batch_buckets(batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Filter existing records to the batch's date and key buckets to avoid shuffling the rest.

    Dates are bucketed too, which limits the broadcast to about a million integers.
    """
    date_bucket = F.pmod(
        fill_null(F.unix_date("fisc_dt"), 0), F.lit(_BUCKETS_PER_DIMENSION)
    )
    bucket = date_bucket * _BUCKETS_PER_DIMENSION + F.pmod(
        F.hash(*SALE_COLUMNS), F.lit(_BUCKETS_PER_DIMENSION)
    )
    batch_buckets = F.broadcast(batch_df.select(bucket.alias("cell")).distinct())
    return existing_df.withColumn("cell", bucket).join(
        batch_buckets, "cell", "left_semi"
    )


class ActiveCorrections(MergedTable):
    """Records whose latest correction is an upsert.

    Deletes are kept in a tombstone table so that an older upsert cannot restore a deleted record.
    That table is written first, and merging a batch into it is idempotent.
    """

    def __init__(self, restatements: DataFrame, folder: str) -> None:
        super().__init__(restatements, folder, part_by_date("fisc_dt"))
        self._withdrawals = PublishedTable(
            restatements.sparkSession, f"{folder}/withdrawals"
        )

    def _prepare(self, batch_df: DataFrame) -> DataFrame:
        return self._merge(batch_df)

    def _store(self, df: DataFrame, batch_id: int) -> None:
        tombstones = stage(df.where(F.col("op_cd") == DELETE))
        if self._withdrawals.exists():
            existing_df = self._withdrawals.read_parts(
                collect_distinct_parts(tombstones, self._part)
            )
            tombstones = self._merge(tombstones.unionByName(existing_df))
        self._withdrawals.put(tombstones, self._part, gather=True)
        super()._store(df, batch_id)

    def _earlier(self, parts: set[str]) -> DataFrame:
        upserts = super()._earlier(parts).withColumn("op_cd", F.lit(UPSERT))
        return upserts.unionByName(self._withdrawals.read_parts(parts))

    def _merge(self, df: DataFrame) -> DataFrame:
        return get_latest_changes(df, RESTATEMENTS)

    def _shown(self, df: DataFrame) -> DataFrame:
        return df.where(F.col("op_cd") == UPSERT).select(
            *SALE_COLUMNS, "restate_id", "issued_ts"
        )


class SalesStreaks(MergedTable):
    """Sales streaks for each barcode in each store.

    A batch's sale dates are sessionized into streaks, and the same logic merges streaks across
    batches, so a late row can extend a streak or bridge two. Session windows would need a
    watermark.

    A streak can span any dates, so the table is partitioned by a hash of the store.
    ``num_buckets`` must not change for an existing table.
    """

    def __init__(self, pos: DataFrame, folder: str, num_buckets: int = 16) -> None:
        super().__init__(
            pos,
            folder,
            F.pmod(F.hash("sold_to_nbr"), F.lit(num_buckets)).cast("string"),
        )

    def _prepare(self, batch_df: DataFrame) -> DataFrame:
        daily_sales = (
            batch_df.where(not_null(*LISTING_KEY, "fisc_dt") & positive("sale_qty"))
            .groupBy(*LISTING_KEY, F.col("fisc_dt").alias("first_dt"))
            .agg(F.count("*").alias("row_count"), F.sum("sale_qty").alias("sale_qty"))
        )
        return self._merge(daily_sales.withColumn("last_dt", F.col("first_dt")))

    def _merge(self, df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*LISTING_KEY).orderBy("first_dt")
        previous_end = F.max("last_dt").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_streak = fill_null(
            F.datediff("first_dt", previous_end) > MAX_GAP_DAYS, True
        )
        return (
            df.withColumn("starts_run", is_new_streak)
            .withColumn("run_nbr", F.count_if("starts_run").over(window))
            .groupBy(*LISTING_KEY, "run_nbr")
            .agg(
                F.min("first_dt").alias("first_dt"),
                F.max("last_dt").alias("last_dt"),
                F.sum("row_count").alias("row_count"),
                F.sum("sale_qty").alias("sale_qty"),
            )
            .drop("run_nbr")
        )


def stream_drop_resends(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate the point-of-sale stream, dropping repeated and resent rows."""
    pos = stream_table(spark, data_dir, "pos")
    return DistinctRecords(
        pos, target or create_scratch_folder(spark, "records")
    ).catch_up()


def stream_restatement_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert restatements into the active corrections, regardless of arrival order."""
    restatements = stream_table(spark, data_dir, "pos_restatements")
    folder = target or create_scratch_folder(spark, "corrections")
    return ActiveCorrections(restatements, folder).catch_up()


def stream_selling_runs(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update the sales streaks, which show when listings start and stop selling."""
    pos = stream_table(spark, data_dir, "pos")
    return SalesStreaks(pos, target or create_scratch_folder(spark, "runs")).catch_up()
