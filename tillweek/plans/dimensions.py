"""Calendar, product and store dimension lookups for the analytical reports.

In the summary, duplicate master rows fan out sales. These lookups resolve each key to a single
value instead, so every sale is counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillweek.config import NOT_APPLICABLE
from tillweek.functions.columns import not_null, fill_null
from tillweek.functions.fiscal import DAYS_PER_WEEK
from tillweek.operators.joins import lookup_join


def join_calendar(
    df: DataFrame, calendar: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with at most one row per calendar day, week or period.

    It has at most 371 rows per year regardless of sales volume, so it is always broadcast.
    """
    return df.join(F.broadcast(calendar), on, how)


def with_stated_week(
    df: DataFrame, calendar: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the fiscal period and week end date for each row's ``fisc_yr_wk``."""
    return join_calendar(df, calendar, "fisc_yr_wk", how)


def with_week_of_date(
    df: DataFrame, calendar: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``calendar_wk``, its period and its end date for the week that contains ``fisc_dt``."""
    week_end = F.col("fisc_wk_end_dt")
    daily_calendar = calendar.select(
        F.explode(
            F.array(*(F.date_sub(week_end, n) for n in range(DAYS_PER_WEEK)))
        ).alias("fisc_dt"),
        F.col("fisc_yr_wk").alias("calendar_wk"),
        "fisc_yr_pd",
        week_end,
    )
    return join_calendar(df, daily_calendar, "fisc_dt", how)


def with_period_length(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``period_weeks``, the number of calendar weeks in ``fisc_yr_pd``."""
    period_lengths = calendar.groupBy("fisc_yr_pd").agg(
        F.count("*").alias("period_weeks")
    )
    return join_calendar(df, period_lengths, "fisc_yr_pd")


def with_category(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``category``: the barcode's first upper-cased category in sort order, or 'NA' if none."""
    categories = products.groupBy("gtin").agg(
        F.min(F.upper("catg_nm")).alias("category")
    )
    joined = lookup_join(df, categories, "gtin")
    return joined.withColumn("category", fill_null("category", NOT_APPLICABLE))


def map_stores_to_accounts(accounts: DataFrame) -> DataFrame:
    """Return the lowest account number for each store."""
    stores = accounts.where(not_null("sold_to_nbr"))
    return stores.groupBy("sold_to_nbr").agg(F.min("plan_to_nbr").alias("plan_to_nbr"))


def with_account(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``plan_to_nbr``: the store's lowest account number, or null if it has none."""
    return lookup_join(df, map_stores_to_accounts(accounts), "sold_to_nbr")
