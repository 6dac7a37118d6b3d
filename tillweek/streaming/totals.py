"""Sales totals updated incrementally as point-of-sale rows arrive.

Totals per retailer use a streaming aggregation. Totals per account or store would need large state
that never expires; since sums are additive, each batch is merged into the target table instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillweek.functions.amounts import sum_amounts_or_zero, measure_sums, sum_or_zero
from tillweek.functions.columns import first_matching_label, not_null
from tillweek.functions.fiscal import WEEKS_PER_QUARTER
from tillweek.operators.joins import fits_broadcast, lookup_join, stage_for_size_check
from tillweek.operators.year_ago import explode_current_and_year_ago, split_by_year
from tillweek.plans.dimensions import (
    join_calendar,
    map_stores_to_accounts,
    with_category,
    with_stated_week,
)
from tillweek.plans.summary.year_over_year import BOTH_YEARS, CURRENT, YEAR_AGO
from tillweek.sources.inputs import read_table, read_tables
from tillweek.sources.schemas import SALE_MEASURES
from tillweek.sources.scratch import create_scratch_folder
from tillweek.streaming.source import stream_table
from tillweek.streaming.tables import (
    MergedTable,
    TotalsTable,
    part_by_date,
    part_by_stated_week,
)


def track_weekly_totals(pos: DataFrame, folder: str) -> TotalsTable:
    """Build a table of row counts, sums and last sale date per feed, retailer and stated week."""
    key = ["src_nm", "retlr_nm", "fisc_yr_wk"]
    totals = pos.groupBy(*key).agg(
        F.count("*").alias("row_count"),
        *measure_sums(*SALE_MEASURES),
        F.max("fisc_dt").alias("last_fisc_dt"),
    )
    return TotalsTable(totals, key, folder, part_by_stated_week(WEEKS_PER_QUARTER))


class AccountSales(MergedTable):
    """Totals per account, category and week. Each row counts once, even with no master data match.

    If the store master is too large to broadcast, each batch is pre-aggregated by store so that
    the join shuffles aggregates instead of raw rows.
    """

    def __init__(
        self,
        pos: DataFrame,
        accounts: DataFrame,
        products: DataFrame,
        calendar: DataFrame,
        folder: str,
    ) -> None:
        sales = pos.select("sold_to_nbr", "gtin", "fisc_yr_wk", "sale_val", "sale_qty")
        enriched_sales = with_stated_week(
            with_category(sales, products), calendar, "left"
        )
        super().__init__(enriched_sales, folder, part_by_date("fisc_wk_end_dt"))
        self._accounts = stage_for_size_check(map_stores_to_accounts(accounts))

    def _prepare(self, batch_df: DataFrame) -> DataFrame:
        sales = batch_df.withColumn("row_count", F.lit(1))
        if not fits_broadcast(self._accounts):
            sales = self._sum_by("sold_to_nbr", sales)
        return self._merge(lookup_join(sales, self._accounts, "sold_to_nbr"))

    def _merge(self, df: DataFrame) -> DataFrame:
        return self._sum_by("plan_to_nbr", df)

    @staticmethod
    def _sum_by(group_col: str, df: DataFrame) -> DataFrame:
        return df.groupBy(group_col, "category", "fisc_wk_end_dt").agg(
            F.sum("row_count").alias("row_count"),
            sum_amounts_or_zero("sale_val").alias("sale_val"),
            sum_or_zero("sale_qty").alias("sale_qty"),
        )


class StoreYoySales(MergedTable):
    """Weekly sales per store, compared with the same week number of the prior year.

    Each row contributes to its own week and to the same week of the next year, so an aggregation
    replaces a stream-stream join.
    """

    def __init__(self, pos: DataFrame, calendar: DataFrame, folder: str) -> None:
        week_keys = calendar.select(
            "fisc_yr_wk", F.col("fisc_yr_wk").cast("int").alias("week_key")
        )
        stated_weeks = week_keys.withColumnRenamed("fisc_yr_wk", "stated_wk")
        week_map = explode_current_and_year_ago(stated_weeks, "week_key", []).join(
            week_keys, "week_key"
        )
        sales = pos.where(not_null("sold_to_nbr")).withColumnRenamed(
            "fisc_yr_wk", "stated_wk"
        )
        is_current = F.col("is_current")
        yoy_sales = (
            join_calendar(sales, week_map, "stated_wk")
            .withColumns(split_by_year(is_current, ["sale_val"]))
            .withColumn("avail", F.when(is_current, CURRENT).otherwise(YEAR_AGO))
            .select("sold_to_nbr", "fisc_yr_wk", "sale_val", "yr_ago_sale_val", "avail")
        )
        super().__init__(yoy_sales, folder, part_by_stated_week())

    def _prepare(self, batch_df: DataFrame) -> DataFrame:
        return self._merge(batch_df)

    def _merge(self, df: DataFrame) -> DataFrame:
        single_year_cases = [
            (label, F.bool_and(F.col("avail") == label))
            for label in (CURRENT, YEAR_AGO)
        ]
        return df.groupBy("sold_to_nbr", "fisc_yr_wk").agg(
            sum_amounts_or_zero("sale_val").alias("sale_val"),
            sum_amounts_or_zero("yr_ago_sale_val").alias("yr_ago_sale_val"),
            first_matching_label(single_year_cases, otherwise=BOTH_YEARS).alias(
                "avail"
            ),
        )


def stream_weekly_totals(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update the weekly totals per feed and retailer, including late-arriving rows."""
    pos = stream_table(spark, data_dir, "pos")
    return track_weekly_totals(
        pos, target or create_scratch_folder(spark, "totals")
    ).catch_up()


def stream_account_category_sales(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update the weekly totals per account and category."""
    pos = stream_table(spark, data_dir, "pos")
    dim_dfs = read_tables(spark, data_dir, "accounts", "products", "calendar")
    return AccountSales(
        pos, *dim_dfs, target or create_scratch_folder(spark, "sales")
    ).catch_up()


def stream_year_over_year(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update each store's weekly year-over-year comparison."""
    pos = stream_table(spark, data_dir, "pos")
    calendar = read_table(spark, data_dir, "calendar")
    return StoreYoySales(
        pos, calendar, target or create_scratch_folder(spark, "years")
    ).catch_up()
