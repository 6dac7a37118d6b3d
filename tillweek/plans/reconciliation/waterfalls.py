"""Reconcile inputs with the summary by assigning each row one inclusion or exclusion reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillweek.config import DEFAULT_RULES, ReportingRules
from tillweek.functions.amounts import amount_or_zero, sum_amounts, sum_amounts_or_zero
from tillweek.functions.columns import first_matching_label, fill_null
from tillweek.functions.fiscal import date_literal, weeks_before
from tillweek.functions.text import normalize_account_number
from tillweek.operators.joins import lookup_join
from tillweek.plans.summary.accounts import get_account_names, is_active, is_eligible
from tillweek.plans.summary.cutoff import find_cutoff
from tillweek.plans.summary.enrichment import is_attributed_by_store
from tillweek.plans.summary.ledger import is_elapsed, is_reported_unit
from tillweek.plans.summary.refresh import has_account
from tillweek.sources.inputs import read_tables

REPORTED = "reported"


def _is_not_true(condition: Column) -> Column:
    """True where the condition is false or null."""
    return ~fill_null(condition, False)


def _sum_by_reason(
    df: DataFrame, master_data_reason: Column, value_col: str
) -> DataFrame:
    reason = F.coalesce("own_reason", master_data_reason).alias("reason")
    return df.groupBy("src_nm", reason).agg(
        F.sum("row_count").alias("row_count"),
        sum_amounts_or_zero(value_col).alias(value_col),
    )


def explain_pos_rows(
    pos: DataFrame, accounts: DataFrame, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate row counts and sales by feed and first exclusion reason; totals match ``pos``."""
    cutoff = date_literal(find_cutoff(pos, rules))
    sale_date = F.col("fisc_dt")
    row_reason = first_matching_label(
        [
            ("no_date", sale_date.isNull() | cutoff.isNull()),
            ("after_cutoff", sale_date > cutoff),
            ("too_old", sale_date < weeks_before(cutoff, rules.history_weeks)),
        ]
    )
    totals = pos.groupBy(
        "src_nm",
        "sold_to_nbr",
        row_reason.alias("own_reason"),
        is_attributed_by_store(rules).alias("by_store"),
    ).agg(F.count("*").alias("row_count"), sum_amounts("sale_val").alias("sale_val"))

    active = is_eligible(rules) & is_active("sold_to_nm", "plan_to_nm", rules=rules)
    stores = accounts.groupBy("sold_to_nbr").agg(
        F.count_if(is_eligible(rules)).alias("eligible_rows"),
        F.count_if(active).alias("active_rows"),
        F.count_if(active & has_account()).alias("reported_rows"),
    )
    store_reason = first_matching_label(
        [
            ("unknown_store", F.col("eligible_rows").isNull()),
            ("ineligible_store", F.col("eligible_rows") == 0),
            ("routed_retailer", ~F.col("by_store")),
            ("inactive", F.col("active_rows") == 0),
            ("no_account", F.col("reported_rows") == 0),
        ],
        otherwise=REPORTED,
    )
    return _sum_by_reason(
        lookup_join(totals, stores, "sold_to_nbr"), store_reason, "sale_val"
    )


def explain_net_sales(
    ledger: DataFrame, accounts: DataFrame, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate net sales by source system and reason, counting each posting once.

    'multiplied' marks postings that the year-to-date total counts once per account name.
    """
    in_scope = ledger.where(is_reported_unit(rules) & is_elapsed())
    closing_year = F.lit(in_scope.agg(F.max("fisc_yr")).first()[0])
    row_reason = first_matching_label(
        [
            ("other_unit", _is_not_true(is_reported_unit(rules))),
            ("not_elapsed", _is_not_true(is_elapsed())),
            ("other_year", _is_not_true(F.col("fisc_yr") == closing_year)),
        ]
    )
    totals = (
        ledger.where(F.col("meas_nm") == "NET SALES")
        .withColumn("plan_to_nbr", normalize_account_number("plan_to_nbr"))
        .groupBy("src_nm", "plan_to_nbr", row_reason.alias("own_reason"))
        .agg(
            F.count("*").alias("row_count"),
            sum_amounts(amount_or_zero("actl_meas_val")).alias("net_sales"),
        )
    )
    names = (
        get_account_names(accounts, rules)
        .groupBy("plan_to_nbr")
        .agg(F.count_if(is_active("plan_to_nm", rules=rules)).alias("active_names"))
    )
    account_reason = first_matching_label(
        [
            ("no_eligible_account", F.col("active_names").isNull()),
            ("inactive", F.col("active_names") == 0),
            ("multiplied", F.col("active_names") > 1),
        ],
        otherwise=REPORTED,
    )
    return _sum_by_reason(
        lookup_join(totals, names, "plan_to_nbr"), account_reason, "net_sales"
    )


def pos_exclusion_waterfall(
    spark: SparkSession, data_dir: str, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile raw point-of-sale totals with the summary by exclusion reason."""
    return explain_pos_rows(*read_tables(spark, data_dir, "pos", "accounts"), rules)


def ledger_exclusion_waterfall(
    spark: SparkSession, data_dir: str, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile ledger net sales with the summary's year-to-date total by exclusion reason."""
    return explain_net_sales(*read_tables(spark, data_dir, "ledger", "accounts"), rules)
