"""Test the physical plan properties that matter most at scale."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    get_physical_plan,
    settings,
)
from tillweek.definitions import load_sql_definition
from tillweek.plans import ingest, sales, summary
from tillweek.reports import REPORTS


def find_scans(plan, table):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"{table}.parquet" in line
    ]


def find_shuffles(plan):
    return re.findall(r"(?<!Reused)Exchange hashpartitioning\(([^)]*)", plan)


def test_sales_filters_are_pushed_down_and_dimensions_are_not_shuffled(
    spark, data_root
):
    plan = get_physical_plan(summary.section_sales_value(spark, data_root / "sf0.01"))
    (scan,) = find_scans(plan, "pos")
    assert "GreaterThanOrEqual(fisc_dt" in scan and "LessThanOrEqual(fisc_dt" in scan
    assert "Not(In(retlr_nm" in scan
    assert "load_ts" not in scan
    (shuffle_keys,) = find_shuffles(plan)
    assert shuffle_keys.startswith("sold_to_nbr#")


def test_non_broadcast_store_dimension_does_not_reshuffle_sales(
    spark, data_root, monkeypatch
):
    monkeypatch.setattr("tillweek.operators.hot_keys.fits_broadcast", lambda _: False)
    df = summary.section_sales_value(spark, data_root / "sf0.01")
    with settings(spark, LARGE_DATA_CONF):
        plan = get_physical_plan(df.select("*"))
    assert "SortMergeJoin [sold_to_nbr" in plan
    assert len(find_scans(plan, "pos")) == 1
    assert [keys.split("#")[0] for keys in find_shuffles(plan)] == ["sold_to_nbr"] * 2


def test_amounts_are_summed_as_integers_before_shuffle(spark, data_root):
    plan = get_physical_plan(summary.pos_weekly_windows(spark, data_root / "sf0.01"))
    assert "partial_sum(UnscaledValue(" in plan
    assert "sum(sale_val" not in plan


def test_large_product_join_is_salted_and_only_calendar_is_broadcast(
    spark, data_root, large_plans
):
    plan = get_physical_plan(summary.section_sales_value(spark, data_root / "sf0.01"))
    assert plan.count("BroadcastExchange") == 1
    assert sum("_salt" in keys for keys in find_shuffles(plan)) == 2


def test_ledger_scan_is_limited_to_closing_year_and_shuffled_once(spark, data_root):
    plan = get_physical_plan(summary.ledger_timeframes(spark, data_root / "sf0.01"))
    (scan,) = find_scans(plan, "ledger")
    assert "EqualTo(fisc_yr," in scan and "EqualTo(ytd_ytg_cd,YTD)" in scan
    assert sum("catg_nm" in keys for keys in find_shuffles(plan)) == 1


def test_unskewed_deliveries_use_one_shuffle_and_one_sort(spark, data_root):
    plan = get_physical_plan(ingest.pos_latest_delivery(spark, data_root / "sf0.01"))
    assert (len(find_shuffles(plan)), plan.count("Sort [")) == (1, 1)


def test_top_movers_applies_group_limit_before_shuffle(spark, data_root):
    plan = get_physical_plan(sales.top_movers(spark, data_root / "sf0.01"))
    assert re.search(r"WindowGroupLimit .* 5, Partial", plan)


@pytest.mark.parametrize("name", ["out_of_stock_gaps", "distribution_and_velocity"])
def test_joins_on_store_key_are_salted(spark, awkward_dir, large_plans, name):
    plan = get_physical_plan(REPORTS[name](spark, awkward_dir))
    (join_keys,) = re.findall(r"Join \[(sold_to_nbr[^\]]*)", plan)
    assert "_salt" in join_keys


@pytest.mark.parametrize(
    "name",
    [
        "account_concentration",
        "category_share",
        "retailer_price_gaps",
        "store_panel_sample",
        "trade_spend_allocation",
    ],
)
def test_rankings_match_sql_when_groups_are_sliced(
    spark, awkward_dir, large_plans, monkeypatch, name
):
    monkeypatch.setattr(
        "tillweek.operators.running.find_hot_keys", lambda *_: F.lit(True)
    )
    report_df = REPORTS[name](spark, awkward_dir)
    assert "_slice" in get_physical_plan(report_df)
    assert_matches_sql(report_df, load_sql_definition(name), awkward_dir)
