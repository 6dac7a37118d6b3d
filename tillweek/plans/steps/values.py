"""Individual column derivations used by the summary, shown alongside their source columns."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillweek.config import DEFAULT_RULES, ReportingRules
from tillweek.functions.amounts import parse_number
from tillweek.functions.fiscal import parse_year, week_number, week_year, weeks_before
from tillweek.functions.text import normalize_account_number, concat_as_text
from tillweek.plans.summary.enrichment import pos_enriched
from tillweek.plans.summary.ledger import (
    is_counted_measure,
    is_reported_unit,
    ledger_timeframes,
    with_period_keys,
)
from tillweek.plans.summary.refresh import (
    HASHED_COLUMNS,
    fill_missing_product_labels,
    with_audit_columns,
    with_hash_key,
)
from tillweek.plans.summary.sections import (
    section_sales_performance,
    section_sales_value,
    add_weights_in_pounds,
    fill_null_sales,
)
from tillweek.plans.summary.year_over_year import YOY_MEASURES, pos_year_over_year
from tillweek.sources.inputs import read_table


def padded_account_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's raw account number and its padded join key for the store master."""
    padded = normalize_account_number("plan_to_nbr").alias("padded_nbr")
    return read_table(spark, data_dir, "ledger").select("plan_to_nbr", padded)


def calendar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's fiscal week and its calendar join key."""
    key = concat_as_text(week_year("fisc_yr_wk"), week_number("fisc_yr_wk"))
    return read_table(spark, data_dir, "pos").select(
        "fisc_yr_wk", key.alias("calendar_key")
    )


def upper_case_store_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's names and channel in uppercase, as compared by the filters."""
    label_cols = ("sold_to_nm", "plan_to_nm", "hier_d_sales_mgmt_a_nm")
    accounts = read_table(spark, data_dir, "accounts")
    return accounts.select(
        "sold_to_nbr", *(F.upper(name).alias(name) for name in label_cols)
    )


def trimmed_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's raw and trimmed external identifier. Tabs are not trimmed."""
    trimmed = F.trim("tdlinx_nbr").alias("trimmed_nbr")
    return read_table(spark, data_dir, "accounts").select(
        "sold_to_nbr", "tdlinx_nbr", trimmed
    )


def split_week_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each sale's week key into year and week. The two overlap if the key is too short."""
    parts = [
        week_year("fisc_yr_wk").alias("fisc_yr"),
        week_number("fisc_yr_wk").alias("fisc_wk"),
    ]
    return read_table(spark, data_dir, "pos").select("fisc_yr_wk", *parts)


def parsed_amounts(
    spark: SparkSession, data_dir: str, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Return raw and parsed amounts for in-scope postings. Fails on a non-numeric amount."""
    ledger = read_table(spark, data_dir, "ledger")
    return ledger.where(is_reported_unit(rules) & is_counted_measure()).select(
        "actl_meas_val",
        parse_number("actl_meas_val").alias("actl_val"),
        "actl_yr_ago_meas_val",
        parse_number("actl_yr_ago_meas_val").alias("yr_ago_val"),
    )


def ledger_period_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct year, quarter and period in the ledger, with its sortable keys."""
    periods = read_table(spark, data_dir, "ledger").select(
        "fisc_yr", "fisc_qtr", "fisc_pd"
    )
    return with_period_keys(periods.distinct())


def year_ago_report_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's fiscal week and the year in which it is reported as a year-ago sale."""
    next_year = (parse_year(week_year("fisc_yr_wk")) + 1).cast("string")
    return read_table(spark, data_dir, "pos").select(
        "fisc_yr_wk", next_year.alias("report_yr")
    )


def window_bounds(
    spark: SparkSession, data_dir: str, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Return the current and year-ago window bounds, treating each sale date as the cutoff."""
    current = rules.current_window
    year_ago = rules.year_ago_window
    sale_dates = read_table(spark, data_dir, "pos").select("fisc_dt").distinct()
    return sale_dates.select(
        "fisc_dt",
        weeks_before("fisc_dt", current.oldest).alias("current_from_dt"),
        weeks_before("fisc_dt", year_ago.oldest).alias("year_ago_from_dt"),
        weeks_before("fisc_dt", year_ago.newest).alias("year_ago_to_dt"),
    )


def totals_in_pounds(
    spark: SparkSession, data_dir: str, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Return QTD and YTD ledger totals with weights in pounds."""
    return add_weights_in_pounds(ledger_timeframes(spark, data_dir, rules))


def paired_week_labels(
    spark: SparkSession, data_dir: str, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Return each year-over-year row's labels, preferring current values over year-ago ones."""
    return pos_year_over_year(spark, data_dir, rules).drop(*YOY_MEASURES, "avail")


def weeks_with_defaults(
    spark: SparkSession, data_dir: str, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Return enriched weekly sales with 0 for null measures and 'NA' for null product labels."""
    return fill_missing_product_labels(
        fill_null_sales(pos_enriched(spark, data_dir, rules))
    )


def sales_row_hashes(
    spark: SparkSession, data_dir: str, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Return the hash key and its input columns for each row of the point-of-sale section."""
    return with_hash_key(
        section_sales_value(spark, data_dir, rules).select(*HASHED_COLUMNS)
    )


def stamped_ledger_section(
    spark: SparkSession,
    data_dir: str,
    rules: ReportingRules = DEFAULT_RULES,
    load_time: datetime | None = None,
) -> DataFrame:
    """Return the ledger section with all four audit columns set to ``load_time`` (default: now)."""
    timestamp = F.lit(load_time or datetime.now(UTC))
    return with_audit_columns(
        section_sales_performance(spark, data_dir, rules), timestamp
    )
