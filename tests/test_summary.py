"""Tests for the weekly summary, using a hand-calculated example and varying one thing at a time."""

import hashlib
from dataclasses import replace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.builders import (
    parse_date,
    fiscal_calendar,
    make_df,
    make_posting,
    product,
    make_sale,
    make_store,
)
from tests.example import (
    ACCOUNTS,
    CURRENT_SALE,
    CUTOFF_SALE,
    LEDGER,
    OLDEST_SALE,
    POS,
    PRODUCTS,
    YEAR_AGO_SALE,
    make_example_inputs,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    values,
)
from tillweek.config import DEFAULT_RULES
from tillweek.definitions import load_sql_definition
from tillweek.operators.hot_keys import KEY_PART_COLUMN
from tillweek.plans.summary import pos_enriched, pos_year_over_year, section_sales_value
from tillweek.plans.summary.cutoff import find_cutoff
from tillweek.plans.summary.enrichment import enrich_sales
from tillweek.plans.summary.ledger import (
    MEASURE_COLUMNS,
    UnreadableAmountError,
    find_ledger_close,
    sum_to_date,
    pivot_ledger,
)
from tillweek.plans.summary.refresh import SummaryInputs, build_summary
from tillweek.plans.summary.year_over_year import (
    YOY_MEASURES,
    build_yoy_comparison,
    union_window_sales,
)
from tillweek.sources.schemas import AUDIT_COLUMNS, PRODUCT_ATTRIBUTES, SUMMARY_SCHEMA

CUTOFF = parse_date("2024-06-30")
WEEKLY_VALUES = ("fisc_wk_end_dt", "sale_val", "yr_ago_sale_val")


def build_summary_sections(spark, cutoff=None, rules=DEFAULT_RULES, **overrides):
    """Return the ledger and point-of-sale sections for the example inputs with overrides applied."""
    inputs = make_example_inputs(spark, **overrides)
    summary = build_summary(inputs, parse_date(cutoff), rules)
    df = spark.createDataFrame(summary.toArrow())
    return df.where("sectn_nm = 'SALES_PERFORMANCE'"), df.where(
        "sectn_nm = 'SALES_VALUE'"
    )


@pytest.fixture(scope="module")
def example(spark):
    return build_summary_sections(spark)


def test_summary_matches_schema_and_has_single_load_timestamp(example):
    summary = example[0].union(example[1])
    assert summary.dtypes == [
        (f.name, f.dataType.simpleString()) for f in SUMMARY_SCHEMA
    ]
    (load_time,) = {time for row in values(summary, *AUDIT_COLUMNS) for time in row}
    assert load_time is not None


def test_ledger_section(example):
    ledger, _ = example
    assert values(
        ledger, "tmfrm_cd", "actl_nsv", "yr_ago_actl_nsv", "actl_net_kg_val"
    ) == [
        ("QTD", 55, 44, 10),
        ("YTD", 155, 134, 10),
    ]
    qtd_row = ledger.where("tmfrm_cd = 'QTD'").first()
    assert qtd_row.actl_net_lb_val == pytest.approx(22.0462)
    assert qtd_row.yr_ago_actl_net_lb_val == pytest.approx(17.63696)
    assert (
        qtd_row.fisc_wk_end_dt
        == qtd_row.latst_data_avail_dt
        == parse_date("2024-05-26")
    )
    assert qtd_row.sold_to_nbr == qtd_row.sold_to_nm == "NA"
    hash_input = b"ledgerSALES_PERFORMANCE2024-05-26QTD0000000042ACME FOODSCRACKERSK1SALTY SNACKING"
    assert qtd_row.hash_key == hashlib.md5(hash_input).hexdigest()
    assert {qtd_row[name] for name in YOY_MEASURES} == {0}


def test_sales_section(example):
    _, sales = example
    assert values(sales, "fisc_wk_end_dt", *YOY_MEASURES, "hash_key") == [
        (
            parse_date("2023-04-16"),
            0,
            6,
            0,
            1,
            0,
            1,
            "634c9c8f5be938acd4480f55d46b515a",
        ),
        (
            parse_date("2023-07-02"),
            15,
            0,
            3,
            0,
            2,
            0,
            "e2f8de662411f063b318bb8b7bc71bdc",
        ),
        (parse_date("2024-05-26"), 8, 0, 1, 0, 1, 0, None),
        (
            parse_date("2024-06-30"),
            20,
            15,
            2,
            3,
            1,
            2,
            "c5b1bb97fba1f34e285687158fd16876",
        ),
    ]
    labels = values(
        sales, "tmfrm_cd", "latst_data_avail_dt", "sold_to_nm", "plan_to_nm"
    )
    assert set(labels) == {("NA", CUTOFF, "Store One", "Acme Foods")}
    assert {value for row in values(sales, *MEASURE_COLUMNS) for value in row} == {0}


def test_routed_and_null_retailers_are_attributed_by_name_then_dropped(spark):
    routed_sales = [
        CUTOFF_SALE,
        make_sale(retlr_nm="TORVEK CLUB"),
        make_sale(retlr_nm=None),
    ]
    _, pos, *dimensions = make_example_inputs(spark, pos=routed_sales)
    enriched = enrich_sales(build_yoy_comparison(pos, CUTOFF), *dimensions)
    assert values(enriched, "plan_to_nm", "plan_to_nbr", "sold_to_nm") == [
        (None, "", None),
        ("PENNY LANTERN", "0000000077", None),
        ("TORVEK CLUB", "", None),
    ]
    assert build_summary_sections(spark, pos=routed_sales)[1].isEmpty()


def test_unknown_store_sales_are_kept_in_yoy_but_dropped_by_enrichment(spark):
    _, pos, *dimensions = make_example_inputs(spark, pos=[make_sale(sold_to_nbr="ST9")])
    yoy_df = build_yoy_comparison(pos, CUTOFF)
    assert yoy_df.count() == 1
    assert enrich_sales(yoy_df, *dimensions).isEmpty()


def test_account_without_eligible_store_has_totals_but_null_name(spark, example):
    inputs = make_example_inputs(spark)
    totals = sum_to_date(
        inputs.ledger, inputs.accounts, find_ledger_close(inputs.ledger)
    )
    assert ("0000000088", None) in values(totals, "plan_to_nbr", "plan_to_nm")
    assert "0000000088" not in values(example[0], "plan_to_nbr")


def test_account_names_colliding_after_normalization_double_totals(spark):
    stores = [
        make_store("ST1", plan_to_nm="Q&V East"),
        make_store("ST4", plan_to_nm="Q&V West"),
    ]
    ledger, _ = build_summary_sections(spark, accounts=stores)
    assert values(ledger, "plan_to_nm", "actl_nsv") == [("Q&V", 110), ("Q&V", 310)]


def test_duplicate_dimension_rows_fan_out_sales(spark):
    _, sales = build_summary_sections(
        spark, pos=[CURRENT_SALE], accounts=ACCOUNTS * 2, products=PRODUCTS * 3
    )
    assert values(sales, "sale_val") == [20] * 6


def test_year_ago_amount_is_repeated_per_product_type(spark):
    _, sales = build_summary_sections(
        spark, pos=[*POS, make_sale(value=4, gtin_type_cd="CASE")]
    )
    assert values(sales, *WEEKLY_VALUES)[-2:] == [(CUTOFF, 4, 15), (CUTOFF, 20, 15)]


def test_null_join_keys_do_not_match(spark):
    _, sales = build_summary_sections(
        spark, pos=[row | {"gtin": None} for row in (CURRENT_SALE, YEAR_AGO_SALE)]
    )
    assert values(sales, *WEEKLY_VALUES)[-2:] == [(CUTOFF, 0, 15), (CUTOFF, 20, 0)]


def test_unknown_products_default_to_na_with_null_hash_key(spark):
    _, sales = build_summary_sections(spark, products=[])
    assert (
        values(sales, *PRODUCT_ATTRIBUTES, "hash_key") == [("NA", "NA", "NA", None)] * 4
    )


def test_identical_output_rows_are_not_deduplicated(spark):
    pos = [CUTOFF_SALE, OLDEST_SALE, OLDEST_SALE | {"gtin": "G3"}]
    first, second = build_summary_sections(
        spark, pos=pos, products=[*PRODUCTS, product("G3")]
    )[1].collect()
    assert first == second


def test_oldest_weeks_have_zero_current_sales(spark):
    _, sales = build_summary_sections(
        spark, CUTOFF, pos=[OLDEST_SALE, make_sale("2023-04-16", 9)]
    )
    assert values(sales, *WEEKLY_VALUES) == [
        (parse_date("2023-04-16"), 0, 6),
        (parse_date("2024-04-14"), 0, 9),
    ]


def test_week_end_date_can_exceed_cutoff_after_53_week_year(spark):
    _, sales = build_summary_sections(
        spark, "2021-06-27", pos=[make_sale("2020-06-28")]
    )
    assert values(sales, *WEEKLY_VALUES) == [
        (parse_date("2020-06-28"), 10, 0),
        (parse_date("2021-07-04"), 0, 10),
    ]


def test_week_53_has_null_date_in_next_year(spark):
    _, sales = build_summary_sections(
        spark, "2022-01-09", pos=[make_sale("2021-01-03")]
    )
    assert values(sales, "fisc_wk_end_dt", "hash_key", "yr_ago_sale_val")[0] == (
        None,
        None,
        10,
    )


def test_cutoff_ignores_missing_feed_and_feed_name_variants(spark):
    variant_sales = [
        make_sale("2024-01-07", src_nm="POS_FEED_B"),
        make_sale("2024-01-07", src_nm="pos feed-b"),
    ]
    assert find_cutoff(make_df(spark, "pos", POS[1:] + variant_sales)) == parse_date(
        "2024-07-07"
    )


def test_summary_is_ledger_only_when_all_required_feeds_are_missing(spark):
    ledger, sales = build_summary_sections(spark, pos=[make_sale(src_nm="pos_feed_c")])
    assert (ledger.count(), sales.count()) == (2, 0)


def test_measure_with_only_null_amounts_stays_null(spark):
    ledger, _ = build_summary_sections(spark, ledger=[make_posting(None, "3")])
    assert (
        values(ledger, "actl_nsv", "yr_ago_actl_nsv", "actl_gsv") == [(None, 3, 0)] * 2
    )


def test_dropped_account_still_sets_closing_period(spark):
    ledger, _ = build_summary_sections(
        spark, ledger=[*LEDGER, make_posting(period=7, plan_to_nbr="88")]
    )
    assert values(ledger, "tmfrm_cd", "fisc_wk_end_dt") == [
        ("YTD", parse_date("2024-07-28"))
    ]


def test_closing_quarter_can_precede_closing_year(spark):
    ledger, _ = build_summary_sections(
        spark,
        ledger=[make_posting("2"), make_posting("3", fisc_yr=2025, fisc_qtr=None)],
    )
    assert values(ledger, "tmfrm_cd", "actl_nsv") == [("QTD", 2), ("YTD", 3)]


def test_unmapped_category_defaults_to_na_with_null_hash_key(spark):
    ledger, _ = build_summary_sections(
        spark, ledger=[make_posting(catg_nm="RTEC", dp_bu_cd="ORVELLE")]
    )
    assert values(ledger, "comrcl_catg_cd", "hash_key") == [("NA", None)] * 2


def test_only_ledger_section_normalizes_account_names(spark):
    ledger, sales = build_summary_sections(
        spark, accounts=[make_store(plan_to_nm="q&v east")]
    )
    assert set(values(ledger, "plan_to_nm")) == {"Q&V EAST"}
    assert set(values(sales, "plan_to_nm")) == {"q&v east"}


def test_ledger_section_keeps_account_of_inactive_store(spark):
    ledger, sales = build_summary_sections(
        spark, accounts=[make_store(sold_to_nm="Store One (inactive)")]
    )
    assert (ledger.count(), sales.count()) == (2, 0)


def test_drops_null_account_number_but_keeps_empty_string(spark):
    stores = [make_store(account=None), make_store(account="")]
    assert values(
        build_summary_sections(spark, pos=[CURRENT_SALE], accounts=stores)[1],
        "plan_to_nbr",
    ) == [""]


def test_closing_period_missing_from_calendar_has_null_date(spark):
    weeks = [week for week in fiscal_calendar() if week["fisc_yr_pd"] != 2024005]
    ledger, sales = build_summary_sections(spark, calendar=weeks)
    assert (
        values(ledger, "fisc_wk_end_dt", "latst_data_avail_dt", "hash_key")
        == [(None,) * 3] * 2
    )
    assert set(values(sales, "latst_data_avail_dt")) == {CUTOFF}


def test_six_character_week_key_has_no_year_ago_match_or_date(spark):
    _, sales = build_summary_sections(
        spark, pos=[CURRENT_SALE | {"fisc_yr_wk": "202426"}, YEAR_AGO_SALE]
    )
    assert values(sales, *WEEKLY_VALUES)[0] == (None, 20, 0)


@pytest.mark.parametrize(
    "broken", [make_posting("n/a"), make_posting("1", "", ytd_ytg_cd="YTG")]
)
def test_invalid_amount_in_included_posting_raises(spark, broken):
    inputs = make_example_inputs(spark, ledger=[*LEDGER, broken])
    with pytest.raises(UnreadableAmountError):
        build_summary(inputs, CUTOFF)
    with pytest.raises(SparkRuntimeException, match="Expected a number"):
        pivot_ledger(inputs.ledger, inputs.accounts).collect()


def test_invalid_amounts_in_excluded_postings_are_ignored(spark):
    excluded_postings = [
        make_posting("n/a", meas_nm="UNITS"),
        make_posting("n/a", dp_bu_cd="OTHER"),
    ]
    assert values(
        build_summary_sections(spark, ledger=LEDGER + excluded_postings)[0], "actl_nsv"
    ) == [55, 155]


@pytest.mark.parametrize("row", [CURRENT_SALE, YEAR_AGO_SALE, OLDEST_SALE])
def test_week_key_with_invalid_year_raises(spark, row):
    pos = make_df(spark, "pos", [row | {"fisc_yr_wk": "FY23026"}])
    with pytest.raises(
        SparkRuntimeException, match="Expected a fiscal year but found 'FY23'"
    ):
        build_yoy_comparison(pos, CUTOFF).collect()


def test_applies_custom_rules(spark):
    rules = replace(DEFAULT_RULES, routed_retailers=(), excluded_channels=())
    _, sales = build_summary_sections(spark, rules=rules)
    assert set(values(sales, "sold_to_nbr")) == {"ST1", "ST2", "ST3"}


def test_yoy_comparison_preserves_totals_with_single_product_type(spark, awkward_dir):
    pos = SummaryInputs.read(spark, awkward_dir).pos.withColumn(
        "gtin_type_cd", F.lit("EACH")
    )
    window_totals = (
        union_window_sales(pos, CUTOFF).groupBy("window_cd").agg(F.sum("sale_val"))
    )
    yoy_totals = (
        build_yoy_comparison(pos, CUTOFF)
        .agg(F.sum("sale_val"), F.sum("yr_ago_sale_val"))
        .first()
    )
    assert values(window_totals) == [("CUR", yoy_totals[0]), ("LY", yoy_totals[1])]


@pytest.mark.parametrize(
    "report", [pos_year_over_year, pos_enriched, section_sales_value]
)
def test_hot_key_splitting_preserves_results(
    spark, awkward_dir, large_plans, monkeypatch, report
):
    monkeypatch.setattr("tillweek.plans.summary.outline.MAX_ROWS_PER_KEY", 0)
    df = report(spark, awkward_dir)
    assert KEY_PART_COLUMN in get_physical_plan(df)
    assert_matches_sql(df, load_sql_definition(report.__name__), awkward_dir)


def test_summary_is_independent_of_input_order_and_partitioning(spark, awkward_dir):
    inputs = SummaryInputs.read(spark, awkward_dir)
    shuffled = SummaryInputs(*(df.orderBy(F.rand(1)).repartition(5) for df in inputs))
    assert_same_rows(
        *(build_summary(i, CUTOFF).drop(*AUDIT_COLUMNS) for i in (inputs, shuffled))
    )
