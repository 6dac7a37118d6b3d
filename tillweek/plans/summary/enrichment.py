"""Enrich weekly sales with store, account, product and calendar attributes.

Master data is not deduplicated, so duplicate join keys fan out the sales rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillweek.config import DEFAULT_RULES, ReportingRules
from tillweek.functions.columns import fill_null
from tillweek.functions.text import is_none_of, concat_as_text
from tillweek.operators.hot_keys import KEY_PART_COLUMN, KeyPartitioner
from tillweek.operators.joins import lookup_join
from tillweek.plans.dimensions import with_stated_week
from tillweek.plans.summary.accounts import get_account_names, is_eligible
from tillweek.plans.summary.outline import plan_sales
from tillweek.plans.summary.year_over_year import build_yoy_comparison
from tillweek.sources.inputs import read_tables
from tillweek.sources.schemas import PRODUCT_ATTRIBUTES

STORE_LABELS = ("sold_to_nm", "plan_to_nbr", "plan_to_nm")


def is_attributed_by_store(rules: ReportingRules = DEFAULT_RULES) -> Column:
    """True for sales of ordinary retailers; false for routed retailers and for none."""
    retailer = F.col("retlr_nm")
    return retailer.isNotNull() & ~retailer.isin(*rules.routed_retailers)


def attach_stores(
    sales: DataFrame, stores: DataFrame, partitioner: KeyPartitioner | None = None
) -> DataFrame:
    """Inner join sales to ``stores``, returning one row per match and dropping unmatched sales.

    Sales already partitioned by ``partitioner`` are joined without being shuffled again.
    """
    store_labels = stores.select("sold_to_nbr", *STORE_LABELS)
    if partitioner:
        joined = partitioner.join(sales, store_labels)
    else:
        joined = lookup_join(sales, store_labels, "sold_to_nbr", "inner")
    return joined.select(
        *(name for name in sales.columns if name != KEY_PART_COLUMN), *STORE_LABELS
    )


def attach_routed_accounts(
    sales: DataFrame, accounts: DataFrame, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``routed_nbr``: for a routed retailer, each eligible account of exactly its name."""
    routed_accounts = (
        get_account_names(accounts, rules)
        .where(F.col("plan_to_nm").isin(*rules.routed_retailers))
        .withColumnsRenamed({"plan_to_nm": "retlr_nm", "plan_to_nbr": "routed_nbr"})
    )
    return lookup_join(sales, routed_accounts, "retlr_nm").select(
        *sales.columns, "routed_nbr"
    )


def route_accounts(
    sales: DataFrame,
    accounts: DataFrame,
    rules: ReportingRules = DEFAULT_RULES,
    partitioner: KeyPartitioner | None = None,
) -> DataFrame:
    """Return sales from eligible stores with their store name and attributed account.

    For a routed or null retailer, the store name is null and the account name is the retailer name.
    The account number is looked up by that name and defaults to ''.
    """
    store_sales = attach_stores(sales, accounts.where(is_eligible(rules)), partitioner)
    by_store = is_attributed_by_store(rules)
    overrides = {
        "sold_to_nm": F.lit(None),
        "plan_to_nbr": fill_null("routed_nbr", ""),
        "plan_to_nm": F.col("retlr_nm"),
    }
    attribution_cols = {
        name: F.when(by_store, F.col(name)).otherwise(value)
        for name, value in overrides.items()
    }
    joined = attach_routed_accounts(store_sales, accounts, rules)
    return joined.withColumns(attribution_cols).drop("routed_nbr")


def select_finished_products(
    products: DataFrame, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Drop products with a null or unfinished commercial category and uppercase the labels."""
    finished = products.where(is_none_of("comrcl_catg_cd", [rules.unfinished_category]))
    return finished.select(
        "gtin", *(F.upper(name).alias(name) for name in PRODUCT_ATTRIBUTES)
    )


def attach_products(
    sales: DataFrame, products: DataFrame, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Left join finished products on GTIN, one row per match. Unmatched sales get null labels."""
    joined = lookup_join(sales, select_finished_products(products, rules), "gtin")
    return joined.select(*sales.columns, *PRODUCT_ATTRIBUTES)


def attach_week_end(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``fisc_wk_end_dt`` for ``fisc_yr`` and ``fisc_wk``; null for an unknown week."""
    keyed = sales.withColumn("fisc_yr_wk", concat_as_text("fisc_yr", "fisc_wk"))
    return with_stated_week(keyed, calendar, "left").select(
        *sales.columns, "fisc_wk_end_dt"
    )


def enrich_sales(
    sales: DataFrame,
    accounts: DataFrame,
    products: DataFrame,
    calendar: DataFrame,
    rules: ReportingRules = DEFAULT_RULES,
    partitioner: KeyPartitioner | None = None,
) -> DataFrame:
    """Add store, account and product labels and the week-end date to weekly sales."""
    attributed_sales = route_accounts(sales, accounts, rules, partitioner)
    return attach_week_end(attach_products(attributed_sales, products, rules), calendar)


def pos_enriched(
    spark: SparkSession, data_dir: str, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Return year-over-year weekly sales with store, account, product and calendar attributes."""
    pos, *dimensions = read_tables(
        spark, data_dir, "pos", "accounts", "products", "calendar"
    )
    cutoff, partitioner = plan_sales(pos, rules=rules)
    return enrich_sales(
        build_yoy_comparison(pos, cutoff, rules, partitioner),
        *dimensions,
        rules,
        partitioner,
    )
