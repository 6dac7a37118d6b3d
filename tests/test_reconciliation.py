"""Test the reconciliation reports against the summary they explain or correct."""

from pyspark.sql import functions as F

from tests.builders import parse_date, make_sale, make_store
from tests.example import ACCOUNTS, POS, PRODUCTS, make_example_inputs
from tests.support import values
from tillweek.plans.reconciliation.corrected import (
    build_corrected_summary,
    weekly_summary_corrected,
)
from tillweek.plans.reconciliation.overcount import summary_overcount
from tillweek.plans.summary.refresh import unpublished_summary
from tillweek.plans.summary.sections import SALES_VALUE
from tillweek.sources.schemas import SUMMARY_SCHEMA
from tillweek.sources.targets import read_target


def test_corrected_summary_does_not_double_count(spark):
    inputs = make_example_inputs(
        spark,
        pos=[
            *POS,
            make_sale(value=4, gtin_type_cd="CASE"),
            make_sale(value=1, retlr_nm=None),
        ],
        accounts=[
            *ACCOUNTS,
            make_store(plan_to_nm="ACME FOODS"),
            make_store(account=""),
        ],
        products=PRODUCTS * 2,
    )
    dimension_cols = ("plan_to_nbr", "plan_to_nm", "sold_to_nbr", "fisc_wk_end_dt")
    assert values(
        build_corrected_summary(inputs),
        *dimension_cols,
        "sale_val",
        "yr_ago_sale_val",
        "actl_nsv"
    ) == [
        ("0000000042", "ACME FOODS", "NA", parse_date("2024-05-26"), 0, 0, 55),
        ("0000000042", "ACME FOODS", "NA", parse_date("2024-05-26"), 0, 0, 155),
        ("0000000042", "ACME FOODS", "ST1", parse_date("2023-07-02"), 15, 0, 0),
        ("0000000042", "ACME FOODS", "ST1", parse_date("2024-05-26"), 8, 0, 0),
        ("0000000042", "ACME FOODS", "ST1", parse_date("2024-06-30"), 25, 15, 0),
        ("0000000077", "PENNY LANTERN", "NA", parse_date("2024-06-30"), 30, 0, 0),
    ]


def test_corrected_summary_is_written_with_unique_non_null_hash_key(
    spark, awkward_dir, tmp_path
):
    weekly_summary_corrected(spark, awkward_dir, str(tmp_path))
    target_df = read_target(spark, str(tmp_path))
    hash_keys = values(target_df, "hash_key")
    assert target_df.schema == SUMMARY_SCHEMA
    assert len(set(hash_keys) - {None}) == len(hash_keys) > 0


def test_overcount_reconciles_reported_sales_to_summary(spark, awkward_dir):
    overcount_df = summary_overcount(spark, awkward_dir)
    sales_df = unpublished_summary(spark, awkward_dir).where(
        F.col("sectn_nm") == SALES_VALUE
    )
    summary_totals = values(sales_df.groupBy("src_nm").agg(F.sum("sale_val")))
    reconciled_totals = [
        (feed, sum(components), total)
        for feed, *components, total in values(overcount_df)
    ]
    assert reconciled_totals == [(feed, total, total) for feed, total in summary_totals]
