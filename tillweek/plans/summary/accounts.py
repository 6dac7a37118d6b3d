"""Store and account eligibility filters for the summary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from tillweek.config import DEFAULT_RULES, ReportingRules
from tillweek.functions.columns import all_of
from tillweek.functions.text import is_not_blank, is_none_of, lacks_marker
from tillweek.sources.inputs import read_table


def has_identifier() -> Column:
    """True for store master rows with a non-blank external identifier."""
    return is_not_blank("tdlinx_nbr")


def has_allowed_channel(rules: ReportingRules = DEFAULT_RULES) -> Column:
    """True for store master rows with a non-null, non-excluded channel. Spaces are not trimmed."""
    return is_none_of("hier_d_sales_mgmt_a_nm", rules.excluded_channels)


def is_eligible(rules: ReportingRules = DEFAULT_RULES) -> Column:
    """True for store master rows that are eligible for reporting."""
    return has_identifier() & has_allowed_channel(rules)


def is_active(*name_cols: str, rules: ReportingRules = DEFAULT_RULES) -> Column:
    """True where all name columns are non-null and none contains the inactive marker."""
    return all_of(lacks_marker(name, rules.inactive_marker) for name in name_cols)


def get_account_names(
    accounts: DataFrame, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Return the distinct account number and name pairs for eligible stores."""
    return (
        accounts.where(is_eligible(rules))
        .select("plan_to_nbr", "plan_to_nm")
        .distinct()
    )


def eligible_accounts(
    spark: SparkSession, data_dir: str, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Return store master rows with an external ID and an allowed channel, keeping duplicates."""
    return read_table(spark, data_dir, "accounts").where(is_eligible(rules))
