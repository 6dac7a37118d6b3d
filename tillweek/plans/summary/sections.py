"""Build the sales performance and sales value sections of the summary."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillweek.config import DEFAULT_RULES, NOT_APPLICABLE, ReportingRules
from tillweek.functions.amounts import kg_to_pounds
from tillweek.functions.columns import fill_null
from tillweek.functions.fiscal import date_literal
from tillweek.operators.hot_keys import KeyPartitioner
from tillweek.operators.joins import prune_unknown_keys
from tillweek.operators.layout import with_constants
from tillweek.plans.summary.accounts import is_active, is_eligible
from tillweek.plans.summary.enrichment import (
    attach_products,
    attach_stores,
    attach_week_end,
    is_attributed_by_store,
)
from tillweek.plans.summary.ledger import (
    LedgerClose,
    get_closing_date,
    find_ledger_close,
    sum_to_date,
)
from tillweek.plans.summary.outline import plan_sales
from tillweek.plans.summary.year_over_year import YOY_MEASURES, build_yoy_comparison
from tillweek.sources.inputs import read_tables
from tillweek.sources.schemas import SUMMARY_SCHEMA

logger = logging.getLogger(__name__)

SALES_PERFORMANCE = "SALES_PERFORMANCE"
SALES_VALUE = "SALES_VALUE"


def add_weights_in_pounds(totals: DataFrame) -> DataFrame:
    """Add the ledger's weights in pounds."""
    return totals.withColumns(
        {
            "actl_net_lb_val": kg_to_pounds("actl_net_kg_val"),
            "yr_ago_actl_net_lb_val": kg_to_pounds("yr_ago_actl_net_kg_val"),
        }
    )


def fill_null_sales(weekly_df: DataFrame) -> DataFrame:
    """Fill nulls with 0 in the current and year-ago sales measures."""
    return weekly_df.withColumns({name: fill_null(name, 0) for name in YOY_MEASURES})


def add_sales_value_constants(df: DataFrame, cutoff: date | None) -> DataFrame:
    """Add the constant columns of the point-of-sale section."""
    constants = {"sectn_nm": SALES_VALUE, "tmfrm_cd": NOT_APPLICABLE}
    return with_constants(df, **constants, latst_data_avail_dt=date_literal(cutoff))


def build_performance_section(
    ledger: DataFrame,
    accounts: DataFrame,
    calendar: DataFrame,
    close: LedgerClose,
    rules: ReportingRules = DEFAULT_RULES,
) -> DataFrame:
    """Build to-date ledger totals for active accounts, dated at the end of the closing period.

    An account without an eligible store has no name, so it is not considered active.
    """
    totals = sum_to_date(ledger, accounts, close, rules).where(
        is_active("plan_to_nm", rules=rules)
    )
    closing_date = get_closing_date(calendar, close).scalar()
    section = with_constants(
        add_weights_in_pounds(totals),
        sectn_nm=SALES_PERFORMANCE,
        sold_to_nbr=NOT_APPLICABLE,
        sold_to_nm=NOT_APPLICABLE,
        fisc_wk_end_dt=closing_date,
    )
    return _select_summary_columns(
        section.withColumn("latst_data_avail_dt", F.col("fisc_wk_end_dt"))
    )


def filter_reported_stores(
    accounts: DataFrame, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Filter the store master to the eligible, active stores reported in the summary."""
    return accounts.where(
        is_eligible(rules) & is_active("plan_to_nm", "sold_to_nm", rules=rules)
    )


def enrich_yoy_weeks(
    weekly_df: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    calendar: DataFrame,
    cutoff: date | None,
    rules: ReportingRules = DEFAULT_RULES,
    partitioner: KeyPartitioner | None = None,
) -> DataFrame:
    """Enrich weekly year-over-year sales of non-routed retailers into section rows for ``stores``.

    Retailer, barcode and type are dropped without re-aggregating, so duplicate rows are expected.
    """
    filled_df = fill_null_sales(weekly_df.drop("retlr_nm", "gtin_type_cd", "avail"))
    dated_df = attach_week_end(filled_df, calendar).drop("fisc_yr", "fisc_wk")
    enriched_df = attach_products(
        attach_stores(dated_df, stores, partitioner), products, rules
    )
    return _select_summary_columns(add_sales_value_constants(enriched_df, cutoff))


def build_value_section(
    pos: DataFrame,
    accounts: DataFrame,
    products: DataFrame,
    calendar: DataFrame,
    cutoff: date | None = None,
    rules: ReportingRules = DEFAULT_RULES,
) -> DataFrame:
    """Build weekly sales for active stores with their year-ago values.

    Sales are included up to ``cutoff``, which defaults to the feeds' cut-off; without either, the
    result is empty. Routed retailers have no store name, so they are never active. Their sales and
    those of other excluded stores are filtered out before any shuffle, but only after all years
    have been validated.

    Raises:
        UnreadableYearError: If any sale inside the windows has a fiscal week without a year.
    """
    cutoff, partitioner = plan_sales(pos, cutoff, rules)
    logger.info("Sales are reported up to %s", cutoff)
    stores = filter_reported_stores(accounts, rules)
    sales = prune_unknown_keys(
        pos.where(is_attributed_by_store(rules)), stores, "sold_to_nbr"
    )
    weekly_df = build_yoy_comparison(sales, cutoff, rules, partitioner)
    return enrich_yoy_weeks(
        weekly_df, stores, products, calendar, cutoff, rules, partitioner
    )


def _select_summary_columns(df: DataFrame) -> DataFrame:
    available_cols = set(df.columns)
    return df.select([name for name in SUMMARY_SCHEMA.names if name in available_cols])


def section_sales_performance(
    spark: SparkSession, data_dir: str, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Build the summary's ledger section: quarter- and year-to-date measures of active accounts."""
    ledger, accounts, calendar = read_tables(
        spark, data_dir, "ledger", "accounts", "calendar"
    )
    close = find_ledger_close(ledger, rules)
    return build_performance_section(ledger, accounts, calendar, close, rules)


def section_sales_value(
    spark: SparkSession, data_dir: str, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Build the summary's point-of-sale section: weekly year-over-year sales of active stores."""
    pos, *dimensions = read_tables(
        spark, data_dir, "pos", "accounts", "products", "calendar"
    )
    return build_value_section(pos, *dimensions, rules=rules)
