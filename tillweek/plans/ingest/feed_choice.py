"""Select the highest-priority feed for stores reported by multiple feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillweek.config import DEFAULT_RULES, ReportingRules
from tillweek.functions.columns import not_null
from tillweek.functions.text import is_not_blank
from tillweek.operators.joins import lookup_join
from tillweek.plans.summary.cutoff import is_from_feed
from tillweek.sources.inputs import read_table


def keep_preferred_feed(
    pos: DataFrame, preferred_feeds: Sequence[str] = DEFAULT_RULES.required_feeds
) -> DataFrame:
    """Keep only the highest-priority feed's rows for each store and reported week.

    Feeds are ranked by the first entry of ``preferred_feeds`` that their name contains, then by
    name. Selection is per week because some feeds report at weekly grain, and it falls back to the
    next feed when the preferred one has no data. Rows missing a feed, week or store cannot be
    compared and are always kept.

    The anti join uses only the keys to exclude, so sales are not shuffled while overlap is rare.
    """
    store_week_key = ["sold_to_nbr", "fisc_yr_wk"]
    priority_order = (is_from_feed(feed).desc() for feed in preferred_feeds)
    priority_window = Window.partitionBy(*store_week_key).orderBy(
        *priority_order, "src_nm"
    )
    excluded_keys = (
        pos.where(not_null("src_nm", "fisc_yr_wk") & is_not_blank("sold_to_nbr"))
        .select(*store_week_key, "src_nm")
        .distinct()
        .withColumn("place", F.row_number().over(priority_window))
        .where(F.col("place") > 1)
        .drop("place")
    )
    return lookup_join(pos, excluded_keys, excluded_keys.columns, "left_anti").select(
        pos.columns
    )


def pos_single_feed(
    spark: SparkSession, data_dir: str, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Return point-of-sale rows from one feed per store and week to avoid double counting."""
    return keep_preferred_feed(read_table(spark, data_dir, "pos"), rules.required_feeds)
