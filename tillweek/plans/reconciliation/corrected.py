"""The weekly summary with its known issues corrected and its columns unchanged.

Consumers depend on the existing summary, so this is a separate table that they can migrate to:

* Master data is deduplicated by store, account and barcode to prevent double counting.
* Years are compared over equal windows, regardless of product types, null keys or 53-week years.
* Routed retailers are reported at account level, and sales without a retailer at store level.
* Both sections normalise account numbers and names in the same way.
* Sales with the same labels are aggregated, and ``hash_key`` is unique and non-null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillweek.config import DEFAULT_RULES, NOT_APPLICABLE, ReportingRules
from tillweek.functions.columns import not_null
from tillweek.functions.text import (
    normalize_account_number,
    canonical_name,
    surrogate_key,
)
from tillweek.operators.changes import get_latest_per_key
from tillweek.operators.joins import lookup_join
from tillweek.plans.reconciliation.balanced import compare_equal_windows
from tillweek.plans.reconciliation.routed import get_routed_account_numbers
from tillweek.plans.summary.accounts import is_active, is_eligible
from tillweek.plans.summary.cutoff import find_cutoff
from tillweek.plans.summary.enrichment import select_finished_products
from tillweek.plans.summary.refresh import (
    HASHED_COLUMNS,
    SummaryInputs,
    assemble_summary,
    has_account,
    fill_missing_product_labels,
    ledger_section,
)
from tillweek.plans.summary.sections import (
    filter_reported_stores,
    add_sales_value_constants,
)
from tillweek.sources.schemas import AUDIT_COLUMNS, PRODUCT_ATTRIBUTES
from tillweek.sources.scratch import create_scratch_folder, temporary_stages
from tillweek.sources.targets import publish


def _deduplicate_by_key(key: str, df: DataFrame) -> DataFrame:
    """Keep the last row per key in sort order, preferring populated values to blanks and nulls."""
    return get_latest_per_key(df, [key], df.columns)


def _build_ledger_section(inputs: SummaryInputs, rules: ReportingRules) -> DataFrame:
    """Build the ledger section using a single active name per account."""
    active_accounts = inputs.accounts.where(
        is_eligible(rules) & is_active("plan_to_nm", rules=rules)
    )
    accounts = _deduplicate_by_key(
        "plan_to_nbr", active_accounts.drop("sold_to_nbr", "sold_to_nm")
    )
    ledger = inputs.ledger.fillna({"catg_nm": NOT_APPLICABLE})
    return ledger_section(inputs._replace(ledger=ledger, accounts=accounts), rules)


def _attribute_to_accounts(
    weekly_sales: DataFrame, accounts: DataFrame, rules: ReportingRules
) -> DataFrame:
    """Label weeks that have either a routed retailer or a store. Unreported stores drop out."""
    stores = filter_reported_stores(accounts, rules).where(has_account())
    store_labels = stores.select(
        "sold_to_nbr", "plan_to_nbr", "plan_to_nm", "sold_to_nm"
    )
    enriched_sales = lookup_join(
        weekly_sales, _deduplicate_by_key("sold_to_nbr", store_labels), "sold_to_nbr"
    )
    number = F.coalesce("plan_to_nbr", "routed_nbr")
    name = F.coalesce("plan_to_nm", "retlr_nm")
    return (
        lookup_join(
            enriched_sales, get_routed_account_numbers(accounts, rules), "retlr_nm"
        )
        .where(not_null(name))
        .withColumns(
            {
                "plan_to_nbr": F.when(
                    number != "", normalize_account_number(number)
                ).otherwise(""),
                "plan_to_nm": canonical_name(name, rules.merged_name_prefixes),
            }
        )
        .fillna(NOT_APPLICABLE, ["sold_to_nbr", "sold_to_nm"])
    )


def _build_sales_section(inputs: SummaryInputs, rules: ReportingRules) -> DataFrame:
    """Build the point-of-sale section, mapping barcodes to product labels before any shuffle."""
    cutoff = find_cutoff(inputs.pos, rules)
    routed_name = F.when(
        F.col("retlr_nm").isin(*rules.routed_retailers), F.col("retlr_nm")
    )
    sales = inputs.pos.withColumns(
        {
            "retlr_nm": routed_name,
            "sold_to_nbr": F.when(routed_name.isNull(), F.col("sold_to_nbr")),
        }
    )
    products = _deduplicate_by_key(
        "gtin", select_finished_products(inputs.products, rules)
    )
    enriched_sales = fill_missing_product_labels(lookup_join(sales, products, "gtin"))
    series_keys = ["src_nm", "retlr_nm", "sold_to_nbr", *PRODUCT_ATTRIBUTES]
    weekly_sales = compare_equal_windows(
        enriched_sales, inputs.calendar, cutoff, rules, series_keys
    )
    return add_sales_value_constants(
        _attribute_to_accounts(weekly_sales, inputs.accounts, rules), cutoff
    )


def build_corrected_summary(
    inputs: SummaryInputs, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Combine the corrected ledger and sales sections using the summary's schema."""
    summary = assemble_summary(
        _build_ledger_section(inputs, rules), _build_sales_section(inputs, rules)
    )
    return summary.withColumn("hash_key", surrogate_key(*HASHED_COLUMNS, "sold_to_nbr"))


def weekly_summary_corrected(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    rules: ReportingRules = DEFAULT_RULES,
) -> DataFrame:
    """Publish a summary that counts everything once, routed retailers included, and has a key.

    The stored table has the audit columns, and the rows that are returned do not.
    """
    with temporary_stages():
        summary = build_corrected_summary(SummaryInputs.read(spark, data_dir), rules)
        return publish(
            summary, target or create_scratch_folder(spark, "corrected")
        ).drop(*AUDIT_COLUMNS)
