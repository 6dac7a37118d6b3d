"""Test the input data quality checks on synthetic rows with known defects."""

import pytest

from tests.builders import (
    fiscal_calendar,
    make_dfs,
    make_posting,
    make_sale,
    make_store,
    week_end,
)
from tests.example import ACCOUNTS, POS, PRODUCTS, make_example_inputs
from tests.support import values
from tillweek.plans.quality.readiness import check_readiness
from tillweek.plans.quality.volumes import find_volume_alerts


def collect_failed_checks(spark, **overrides):
    checks_df = check_readiness(make_example_inputs(spark, **overrides))
    return values(
        checks_df.where("status_cd <> 'ok'"), "check_nm", "problem_count", "status_cd"
    )


def test_valid_inputs_pass_all_checks(spark):
    assert collect_failed_checks(spark) == []


def test_defects_that_would_corrupt_refresh_are_blocking(spark):
    without_second_feed = [*POS[1:], make_sale(fisc_yr_wk="FY24026")]
    assert collect_failed_checks(
        spark, pos=without_second_feed, ledger=[make_posting("n/a")] * 2
    ) == [
        ("absent_feeds", 1, "blocking"),
        ("sales_outside_calendar", 1, "warning"),
        ("unreadable_amounts", 2, "blocking"),
        ("unreadable_years", 1, "blocking"),
    ]


def test_duplicate_dimension_rows_and_postings_outside_calendar_are_warnings(spark):
    accounts = [*ACCOUNTS, make_store(plan_to_nm="Acme Foods Inc")]
    ledger = [make_posting(fisc_yr=2031), make_posting(fisc_yr=2031, ytd_ytg_cd="YTG")]
    assert collect_failed_checks(
        spark, accounts=accounts, products=PRODUCTS * 3, ledger=ledger
    ) == [
        ("extra_account_names", 1, "warning"),
        ("postings_outside_calendar", 1, "warning"),
        ("repeated_products", 2, "warning"),
        ("repeated_stores", 1, "warning"),
    ]


@pytest.mark.parametrize(
    "later_weeks, alerts",
    [
        ([10, 30, 20, 20], []),
        ([9, 31, 0, 20], [(9, "low"), (10, "high"), (11, "missing")]),
        ([20, 20], [(11, "missing"), (12, "missing")]),
        ([20, 20, 20, 20, 1], []),
    ],
    ids=["at the tolerance", "beyond it", "dropped out", "after the cut-off"],
)
def test_volume_alerts_against_constant_eight_week_baseline(spark, later_weeks, alerts):
    weekly_counts = enumerate([20] * 8 + later_weeks, start=1)
    sales = [
        make_sale(week_end(week)) for week, count in weekly_counts for _ in range(count)
    ]
    sales += [
        make_sale(None),
        make_sale(retlr_nm=None),
        make_sale(week_end(1), retlr_nm="tiny"),
    ]
    input_dfs = make_dfs(spark, pos=sales, calendar=fiscal_calendar())
    actual = values(
        find_volume_alerts(*input_dfs, week_end(12)), "fisc_wk_end_dt", "alert_cd"
    )
    assert actual == [(week_end(week), alert) for week, alert in alerts]


def test_low_volume_retailer_is_flagged_missing_once_gap_is_significant(spark):
    weekly_counts = {
        "two a week": [2] * 8,
        "every other week": [0, 1] * 4,
        "goes on": [1, 0, 3] * 7,
    }
    sales = [
        make_sale(week_end(week), retlr_nm=retailer)
        for retailer, counts in weekly_counts.items()
        for week, count in enumerate(counts, start=1)
        for _ in range(count)
    ]
    alerts_df = find_volume_alerts(
        *make_dfs(spark, pos=sales, calendar=fiscal_calendar()), week_end(18)
    )
    assert values(alerts_df, "retlr_nm", "fisc_wk_end_dt", "alert_cd") == [
        *(("every other week", week_end(week), "missing") for week in (17, 18)),
        *(("two a week", week_end(week), "missing") for week in range(11, 19)),
    ]
