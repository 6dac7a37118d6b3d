"""Build the current store master and its history from the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillweek.functions.amounts import sum_amounts, sum_amounts_or_zero, sum_or_zero
from tillweek.operators.changes import (
    UPSERT,
    ChangeLog,
    apply_changes,
    get_latest_per_key,
    filter_valid_changes,
)
from tillweek.operators.layout import union_with_missing_columns
from tillweek.plans.dimensions import map_stores_to_accounts
from tillweek.plans.selections import select_calendar_sales
from tillweek.sources.inputs import read_validated_tables, read_table, read_tables
from tillweek.sources.schemas import STORE_COLUMNS
from tillweek.sources.scratch import create_scratch_folder, temporary_stages
from tillweek.sources.targets import publish

STORE_CHANGES = ChangeLog(
    ("sold_to_nbr",), STORE_COLUMNS, effective="eff_dt", entry_id="change_id"
)

# A change to any of these columns creates a new SCD Type 2 version.
TRACKED_COLUMNS = ("plan_to_nbr", "hier_d_sales_mgmt_a_nm")


def get_latest_daily_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate the change log to the latest valid change per store and effective date."""
    valid_changes = filter_valid_changes(changes, STORE_CHANGES)
    tracked = valid_changes.select(
        "sold_to_nbr", "eff_dt", "change_id", "op_cd", *TRACKED_COLUMNS
    )
    return get_latest_per_key(tracked, ["sold_to_nbr", "eff_dt"], ["change_id"])


def build_scd2_history(changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each store.

    Versions are valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive, null if current).
    No-op changes create no version, and a delete leaves a gap in the history.
    """
    store_window = Window.partitionBy("sold_to_nbr").orderBy("eff_dt")
    state = F.when(F.col("op_cd") == UPSERT, F.struct(*TRACKED_COLUMNS))
    return (
        get_latest_daily_changes(changes)
        .withColumn("is_repeat", state.eqNullSafe(F.lag(state).over(store_window)))
        .where(~F.col("is_repeat"))
        .withColumn("valid_to", F.lead("eff_dt").over(store_window))
        .where(F.col("op_cd") == UPSERT)
        .select(
            "sold_to_nbr",
            F.row_number().over(store_window).alias("version_nbr"),
            *TRACKED_COLUMNS,
            F.col("eff_dt").alias("valid_from"),
            "valid_to",
        )
    )


def attribute_sales_as_of(
    pos: DataFrame, changes: DataFrame, accounts: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Aggregate sales by period and the account each store belonged to on the sale date.

    The as-of join is a union and a forward fill, in one sorted pass per store. The account from the
    current master sorts first, followed by each day's change and then its sales totals. Window
    partition size is bounded by the number of days. ``logged_rows`` counts the sales rows whose
    account came from the change log.
    """
    daily_sales = (
        select_calendar_sales(pos, calendar, known=["fisc_dt"])
        .groupBy("sold_to_nbr", F.col("fisc_dt").alias("day"), "fisc_yr_pd")
        .agg(F.count("*").alias("row_count"), sum_amounts("sale_val").alias("sale_val"))
    )
    account_changes = get_latest_daily_changes(changes).select(
        "sold_to_nbr",
        F.col("eff_dt").alias("day"),
        F.struct(
            F.when(F.col("op_cd") == UPSERT, F.col("plan_to_nbr")).alias("plan_to_nbr"),
            F.lit(True).alias("is_logged"),
        ).alias("owner"),
    )
    fallback_accounts = map_stores_to_accounts(accounts).select(
        "sold_to_nbr",
        F.struct("plan_to_nbr", F.lit(False).alias("is_logged")).alias("owner"),
    )
    as_of_window = (
        Window.partitionBy("sold_to_nbr")
        .orderBy(F.asc_nulls_first("day"), F.asc_nulls_first("row_count"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        union_with_missing_columns([daily_sales, account_changes, fallback_accounts])
        .withColumn("owner", F.last("owner", ignorenulls=True).over(as_of_window))
        .where(F.col("row_count").isNotNull())
        .groupBy(F.col("owner.plan_to_nbr").alias("plan_to_nbr"), "fisc_yr_pd")
        .agg(
            F.sum("row_count").alias("row_count"),
            sum_or_zero(F.when(F.col("owner.is_logged"), F.col("row_count"))).alias(
                "logged_rows"
            ),
            sum_amounts_or_zero("sale_val").alias("sale_val"),
        )
    )


def account_master_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Apply the change log's inserts, updates and deletes to the store master and publish it."""
    accounts, changes = read_validated_tables(
        spark, data_dir, "accounts", "account_changes"
    )
    with temporary_stages():
        current_master = apply_changes(accounts, changes, STORE_CHANGES)
        return publish(
            current_master, target or create_scratch_folder(spark, "accounts")
        )


def account_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the SCD Type 2 history of each store's account and channel."""
    history = build_scd2_history(read_table(spark, data_dir, "account_changes"))
    return publish(history, target or create_scratch_folder(spark, "history"))


def sales_by_account_as_was(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per period, attributed to each store's account as of the sale date."""
    tables = read_tables(
        spark, data_dir, "pos", "account_changes", "accounts", "calendar"
    )
    return attribute_sales_as_of(*tables)
