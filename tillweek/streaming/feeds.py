"""Feed delivery monitoring. The streaming state holds one aggregate row per feed and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillweek.config import DEFAULT_RULES, ReportingRules
from tillweek.functions.amounts import sum_amounts_or_zero
from tillweek.functions.columns import not_null, fill_null
from tillweek.functions.fiscal import DAYS_PER_WEEK, date_literal, utc_date
from tillweek.plans.quality.feeds import LATE_AFTER_DAYS, delay_days
from tillweek.plans.summary.cutoff import common_cutoff, find_feed_dates
from tillweek.sources.scratch import create_scratch_folder
from tillweek.streaming.source import stream_table
from tillweek.streaming.tables import SnapshotTable


class ReleasedDailyTotals(SnapshotTable):
    """Daily totals per feed, released once all required feeds have delivered up to that date.

    Nothing is released until every required feed has delivered data, so the cutoff never moves
    backwards. It is stored in ``cutoff_dt``, in the same commit as the days it releases.
    """

    def __init__(
        self, pos: DataFrame, folder: str, rules: ReportingRules = DEFAULT_RULES
    ) -> None:
        daily_totals = (
            pos.where(not_null("fisc_dt"))
            .groupBy("src_nm", "fisc_dt")
            .agg(
                F.count("*").alias("row_count"),
                sum_amounts_or_zero("sale_val").alias("sale_val"),
            )
        )
        super().__init__(daily_totals, folder)
        self._rules = rules

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Publish all days, caching the batch so that reading it twice updates state only once."""
        try:
            super().write_batch(batch_df.persist(), batch_id)
        finally:
            batch_df.unpersist()

    def _prepare(self, batch_df: DataFrame) -> DataFrame:
        feed_dates = find_feed_dates(batch_df, self._rules)
        cutoff = date_literal(
            common_cutoff(feed_dates) if all(feed_dates.values()) else None
        )
        is_released = fill_null(F.col("fisc_dt") <= cutoff, False)
        return batch_df.withColumns({"is_released": is_released, "cutoff_dt": cutoff})


class DeliveryMonitor(SnapshotTable):
    """Total, late and incomplete row counts per feed, in windows starting at each UTC midnight.

    Rows are pre-aggregated by load date, so only daily counts are exploded into sliding windows.
    """

    def __init__(
        self, pos: DataFrame, folder: str, window_days: int = DAYS_PER_WEEK
    ) -> None:
        is_complete = not_null("fisc_dt", "sold_to_nbr", "gtin", "sale_val")
        daily_counts = pos.groupBy("src_nm", utc_date("load_ts").alias("load_dt")).agg(
            F.count("*").alias("row_count"),
            F.count_if(delay_days() > LATE_AFTER_DAYS).alias("late_rows"),
            F.count_if(~is_complete).alias("incomplete_rows"),
        )
        super().__init__(daily_counts, folder)
        self._window_days = window_days

    def _prepare(self, batch_df: DataFrame) -> DataFrame:
        window_starts = F.array(
            *(F.date_sub("load_dt", days) for days in range(self._window_days))
        )
        count_cols = ("row_count", "late_rows", "incomplete_rows")
        return (
            batch_df.withColumn("window_start_dt", F.explode(window_starts))
            .groupBy("src_nm", "window_start_dt")
            .agg(*(F.sum(name).alias(name) for name in count_cols))
        )


def stream_cutoff_release(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    rules: ReportingRules = DEFAULT_RULES,
) -> DataFrame:
    """Update the daily totals, releasing days up to the common cutoff of the required feeds."""
    pos = stream_table(spark, data_dir, "pos")
    table = ReleasedDailyTotals(
        pos, target or create_scratch_folder(spark, "released"), rules
    )
    return table.catch_up().drop("cutoff_dt")


def stream_delivery_monitor(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update each feed's delivery counts over seven-day sliding windows of load time."""
    pos = stream_table(spark, data_dir, "pos")
    return DeliveryMonitor(
        pos, target or create_scratch_folder(spark, "deliveries")
    ).catch_up()
