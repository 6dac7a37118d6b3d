"""Aggregate ledger postings into the summary's quarter- and year-to-date totals."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillweek.config import DEFAULT_RULES, ELAPSED, LEDGER_MEASURES, ReportingRules
from tillweek.functions.amounts import is_invalid_number, parse_number
from tillweek.functions.columns import any_of, fill_null
from tillweek.functions.fiscal import key_number, key_year, period_key
from tillweek.functions.text import (
    normalize_account_number,
    canonical_name,
    commercial_category,
)
from tillweek.operators.joins import lookup_join
from tillweek.operators.layout import explode_by_conditions
from tillweek.plans.summary.accounts import get_account_names
from tillweek.sources.inputs import read_table, read_tables
from tillweek.sources.schemas import LEDGER_AMOUNTS

QUARTER_TO_DATE = "QTD"
YEAR_TO_DATE = "YTD"

MEASURE_COLUMNS = tuple(
    name for measure in LEDGER_MEASURES for name in (measure.actual, measure.year_ago)
)


class UnreadableAmountError(ValueError):
    """Raised when the ledger has a non-numeric amount for a measure used in the summary."""


class LedgerClose(NamedTuple):
    """The latest elapsed year, quarter key and period key of the reported units, if any."""

    year: int | None
    quarter: int | None
    period: int | None


def is_reported_unit(rules: ReportingRules = DEFAULT_RULES) -> Column:
    """True for postings from business units included in the summary."""
    return F.col("dp_bu_cd").isin(*rules.business_units)


def is_elapsed() -> Column:
    """True for postings in periods that have ended."""
    return F.col("ytd_ytg_cd") == ELAPSED


def is_counted_measure() -> Column:
    """True for postings whose measure maps to a summary column."""
    return F.col("meas_nm").isin([measure.name for measure in LEDGER_MEASURES])


def has_invalid_amount() -> Column:
    """True for postings with a non-numeric value in either amount column."""
    return any_of(is_invalid_number(name) for name in LEDGER_AMOUNTS)


def with_period_keys(postings: DataFrame) -> DataFrame:
    """Add the sortable keys ``fisc_yr_qtr`` and ``fisc_yr_pd``."""
    return postings.withColumns(
        {
            "fisc_yr_qtr": period_key("fisc_yr", "fisc_qtr"),
            "fisc_yr_pd": period_key("fisc_yr", "fisc_pd"),
        }
    )


def select_reported_postings(
    ledger: DataFrame, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Filter to the reported business units, pad account numbers and add period keys."""
    postings = ledger.where(is_reported_unit(rules))
    return with_period_keys(postings).withColumn(
        "plan_to_nbr", normalize_account_number("plan_to_nbr")
    )


def with_commercial_category(
    df: DataFrame, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``comrcl_catg_cd``, which is null if no rule matches the category and business unit."""
    category = commercial_category("catg_nm", "dp_bu_cd", rules.category_rules)
    return df.withColumn("comrcl_catg_cd", category)


def pivot_measures(postings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pivot long-format postings into actual and year-ago sums per measure, grouped by ``keys``.

    Postings for other measures contribute 0, so a column is null only if every posting in the group
    belongs to its measure and has no amount. Amounts are parsed only for summary measures.
    """
    amounts = [parse_number(name) for name in LEDGER_AMOUNTS]
    agg_exprs = []
    for measure in LEDGER_MEASURES:
        is_measure = F.col("meas_nm") == measure.name
        for amount, name in zip(
            amounts, (measure.actual, measure.year_ago), strict=True
        ):
            agg_exprs.append(
                F.sum(F.when(is_measure, amount).otherwise(0.0)).alias(name)
            )
    return postings.groupBy(*keys).agg(*agg_exprs)


def get_reported_account_names(
    accounts: DataFrame, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per account and master name, using the ledger section's canonical name.

    Two names with the same canonical form are not deduplicated, so their postings count twice.
    """
    name = canonical_name("plan_to_nm", rules.merged_name_prefixes)
    return get_account_names(accounts, rules).withColumn("plan_to_nm", name)


def pivot_ledger(
    ledger: DataFrame, accounts: DataFrame, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate reported postings by all dimensions, repeating the totals for each account name."""
    period_cols = ["fisc_yr", "fisc_qtr", "fisc_pd"]
    product_cols = ["catg_nm", "dp_bu_cd", "val_curr_cd"]
    source_cols = ["ytd_ytg_cd", "meas_nm", "src_nm"]
    postings = select_reported_postings(ledger, rules)
    totals = pivot_measures(
        postings, ["plan_to_nbr", *period_cols, *product_cols, *source_cols]
    )
    categorized = with_commercial_category(with_period_keys(totals), rules)
    return lookup_join(
        categorized, get_reported_account_names(accounts, rules), "plan_to_nbr"
    ).select(
        "plan_to_nbr",
        *period_cols,
        "fisc_yr_qtr",
        "fisc_yr_pd",
        *product_cols,
        "comrcl_catg_cd",
        *source_cols,
        *MEASURE_COLUMNS,
        "plan_to_nm",
    )


def latest_elapsed_keys() -> list[Column]:
    """Return aggregate expressions for the latest elapsed year, quarter key and period key."""
    keys = ("fisc_yr", "fisc_yr_qtr", "fisc_yr_pd")
    return [F.max(F.when(is_elapsed(), F.col(key))).alias(key) for key in keys]


def find_ledger_close(
    ledger: DataFrame, rules: ReportingRules = DEFAULT_RULES
) -> LedgerClose:
    """Find the latest closed period across all accounts and validate amounts in the same scan.

    Raises:
        UnreadableAmountError: If a summary measure has a non-numeric amount in any period.
    """
    invalid_count_expr = F.count_if(is_counted_measure() & has_invalid_amount())
    postings = select_reported_postings(ledger, rules)
    *latest_keys, invalid_count = postings.agg(
        *latest_elapsed_keys(), invalid_count_expr
    ).first()
    if invalid_count:
        raise UnreadableAmountError(
            f"{invalid_count} counted ledger posting(s) have an amount that is not a number; "
            "ledger_typed_load lists them as 'blocking'"
        )
    return LedgerClose(*latest_keys)


def in_timeframe(timeframe: str, close: LedgerClose) -> Column:
    """True for elapsed postings in the closing quarter or year. Supports predicate pushdown."""
    quarter = F.lit(close.quarter).cast("int")
    conditions = {
        QUARTER_TO_DATE: (F.col("fisc_yr") == key_year(quarter))
        & (F.col("fisc_qtr") == key_number(quarter)),
        YEAR_TO_DATE: F.col("fisc_yr") == F.lit(close.year),
    }
    return is_elapsed() & conditions[timeframe]


def sum_to_date(
    ledger: DataFrame,
    accounts: DataFrame,
    close: LedgerClose,
    rules: ReportingRules = DEFAULT_RULES,
    timeframes: Sequence[str] = (QUARTER_TO_DATE, YEAR_TO_DATE),
) -> DataFrame:
    """Sum measures by timeframe, account number and name, category, business unit and source.

    Timeframes overlap, and currencies are summed without conversion. Postings are tagged with their
    timeframes and shuffled once. Account names are joined after aggregation, and each total is
    multiplied by the number of master names that share its canonical name.
    """
    conditions = {timeframe: in_timeframe(timeframe, close) for timeframe in timeframes}
    tagged = explode_by_conditions(
        select_reported_postings(ledger, rules), "tmfrm_cd", conditions
    )
    keys = ["plan_to_nbr", "tmfrm_cd", "catg_nm", "dp_bu_cd"]
    totals = with_commercial_category(pivot_measures(tagged, [*keys, "src_nm"]), rules)
    name_counts = (
        get_reported_account_names(accounts, rules)
        .groupBy("plan_to_nbr", "plan_to_nm")
        .agg(F.count("*").alias("master_names"))
    )
    multiplier = fill_null("master_names", 1)
    return lookup_join(totals, name_counts, "plan_to_nbr").select(
        "plan_to_nm",
        *keys,
        "comrcl_catg_cd",
        "src_nm",
        *((F.col(name) * multiplier).alias(name) for name in MEASURE_COLUMNS),
    )


def get_closing_date(calendar: DataFrame, close: LedgerClose) -> DataFrame:
    """Return a single row with the closing period's last week-end date (null if unknown)."""
    weeks = calendar.where(F.col("fisc_yr_pd") == F.lit(close.period))
    return weeks.agg(F.max("fisc_wk_end_dt").alias("closing_dt"))


def ledger_commercial_category(
    spark: SparkSession, data_dir: str, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """List commercial category and row count per ledger category and unit, to show rule gaps."""
    grouped = read_table(spark, data_dir, "ledger").groupBy("catg_nm", "dp_bu_cd")
    counts = grouped.agg(F.count("*").alias("row_count"))
    return with_commercial_category(counts, rules).select(
        "catg_nm", "dp_bu_cd", "comrcl_catg_cd", "row_count"
    )


def ledger_wide(
    spark: SparkSession, data_dir: str, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Pivot the ledger to ten measure columns per account and period, with categories and names."""
    return pivot_ledger(*read_tables(spark, data_dir, "ledger", "accounts"), rules)


def ledger_timeframes(
    spark: SparkSession, data_dir: str, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Return QTD and YTD ledger totals per account and category, with year-ago values."""
    ledger, accounts = read_tables(spark, data_dir, "ledger", "accounts")
    return sum_to_date(ledger, accounts, find_ledger_close(ledger, rules), rules)
