"""Validate point-of-sale rows against master data and data quality rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillweek.functions.columns import not_null
from tillweek.functions.fiscal import utc_date
from tillweek.functions.text import trim_to_null
from tillweek.operators.joins import flag_known_keys
from tillweek.plans.dimensions import with_week_of_date
from tillweek.plans.ingest.quarantine import QUARANTINE, publish_with_quarantine
from tillweek.sources.inputs import read_tables
from tillweek.sources.scratch import create_scratch_folder


def _rule_violation_conditions() -> dict[str, Column]:
    """Map each rule name to its violation condition, in reporting order."""
    trimmed_keys = (
        trim_to_null(name) for name in ("src_nm", "retlr_nm", "sold_to_nbr", "gtin")
    )
    week_matches_calendar = not_null("fisc_yr_wk") & F.col("fisc_yr_wk").eqNullSafe(
        F.col("calendar_wk")
    )
    return {
        "missing_key": ~not_null("fisc_dt", *trimmed_keys),
        "wrong_week": not_null("fisc_dt") & ~week_matches_calendar,
        "unknown_store": not_null("sold_to_nbr") & ~F.col("known_store"),
        "unknown_product": not_null("gtin") & ~F.col("known_product"),
        "missing_measure": ~not_null("sale_val", "sale_qty"),
        "sign_mismatch": F.signum("sale_val") != F.signum("sale_qty"),
        "future_date": F.col("fisc_dt") > utc_date("load_ts"),
    }


def validate_sales(
    pos: DataFrame, accounts: DataFrame, products: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return each ``pos`` row once, with comma-separated ``failed_rules`` ('' if valid)."""
    enriched = with_week_of_date(pos, calendar, "left").select(
        *pos.columns, "calendar_wk"
    )
    enriched = flag_known_keys(enriched, accounts, "sold_to_nbr", flag="known_store")
    enriched = flag_known_keys(enriched, products, "gtin", flag="known_product")
    failed_rules = (
        F.when(is_violated, name)
        for name, is_violated in _rule_violation_conditions().items()
    )
    return enriched.select(
        *pos.columns, F.concat_ws(",", *failed_rules).alias("failed_rules")
    )


def pos_validation(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish point-of-sale rows as accepted or quarantined, and return the quarantined rows."""
    validated = validate_sales(
        *read_tables(spark, data_dir, "pos", "accounts", "products", "calendar")
    )
    target = target or create_scratch_folder(spark, "validated")
    return publish_with_quarantine(validated, F.col("failed_rules") == "", target).read(
        QUARANTINE
    )
