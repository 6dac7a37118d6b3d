"""Tests comparing sketches with exact results and projections with held-out sales."""

import math
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.builders import fiscal_calendar, make_dfs, make_sale, week_end
from tests.support import connect_duckdb, values
from tillweek.definitions import expand_sql
from tillweek.plans import estimates
from tillweek.plans.estimates.late_sales import project_late_sales
from tillweek.plans.estimates.missing_weeks import estimate_missing_weeks
from tillweek.plans.estimates.price_tiers import PRICE_QUANTILES
from tillweek.plans.estimates.reach import REACH_SPANS, SKETCH_BITS
from tillweek.sources.inputs import read_tables
from tillweek.sources.targets import read_target


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")


def query_exact_values(data_dir, sql):
    """Run a query in DuckDB and map each row's first two columns to its remaining columns."""
    return {
        row[:2]: row[2:]
        for row in connect_duckdb(data_dir).sql(expand_sql(sql)).fetchall()
    }


def index_by_key(df):
    rows = df.collect()
    rows_by_key = {row[:2]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def is_close(estimate, expected, rel_tol, abs_tol):
    return abs(estimate - expected) <= max(rel_tol * expected, abs_tol)


def test_store_counts(spark, data_dir):
    expected = query_exact_values(
        data_dir,
        """SELECT gtin, fisc_yr_pd, sum(sale_qty), count(DISTINCT sold_to_nbr)
        FROM {{unit_sales}} GROUP BY ALL""",
    )
    actual = index_by_key(estimates.approx_stores_selling(spark, data_dir))
    assert {key: row.sale_qty for key, row in actual.items()} == {
        k: v[0] for k, v in expected.items()
    }
    counts = [(row.store_estimate, expected[key][1]) for key, row in actual.items()]
    assert all(
        estimate >= 1 and is_close(estimate, exact, 0.2, 3)
        for estimate, exact in counts
    )
    assert sum(is_close(*pair, 0.05, 2) for pair in counts) >= 0.95 * len(counts)


def test_rolling_reach_from_saved_sketches(spark, data_dir, tmp_path):
    reach_df = estimates.approx_rolling_reach(spark, data_dir, str(tmp_path))
    assert all(str(tmp_path) in path for path in reach_df.inputFiles())
    max_sketch_bytes = (
        read_target(spark, str(tmp_path)).selectExpr("max(length(sketch))").first()[0]
    )
    assert max_sketch_bytes <= 2**SKETCH_BITS + 64

    expected = query_exact_values(
        data_dir,
        """SELECT category, fisc_wk_end_dt, count(*), list(DISTINCT hash(sold_to_nbr, gtin))
        FROM {{unit_sales}} GROUP BY ALL""",
    )
    actual = index_by_key(reach_df)
    assert {key: row.row_count for key, row in actual.items()} == {
        k: v[0] for k, v in expected.items()
    }
    for (category, end_date), row in actual.items():
        for column, window_weeks in REACH_SPANS.items():
            keys = (
                (category, end_date - timedelta(weeks=lag))
                for lag in range(window_weeks)
            )
            distinct_pairs = set().union(
                *(expected[key][1] for key in keys if key in expected)
            )
            assert is_close(row[column], len(distinct_pairs), 0.08, 2)


def test_price_quantiles(spark, data_dir):
    expected = query_exact_values(
        data_dir,
        """SELECT category, fisc_yr_pd, list_sort(list(sale_val::DOUBLE / sale_vol_lb_val::DOUBLE))
        FROM {{calendar_sales}} WHERE sale_val > 0 AND sale_vol_lb_val > 0 GROUP BY ALL""",
    )
    actual = index_by_key(estimates.approx_price_quantiles(spark, data_dir))
    assert actual.keys() == expected.keys()
    for key, (prices,) in expected.items():
        row, count = actual[key], len(prices)
        assert row.row_count == count
        assert row.p10_price <= row.p50_price <= row.p90_price
        for column, quantile in PRICE_QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.01) * count), 1)
            max_rank = min(math.ceil((quantile + 0.01) * count) + 1, count)
            assert prices[min_rank - 1] <= row[column] <= prices[max_rank - 1]


def test_missing_week_estimate_scales_with_store_size_and_seasonality(spark):
    # Sales double in week 5, which is missing for one regularly and one irregularly reporting store.
    sales = [make_sale(None), make_sale(sold_to_nbr=None)]
    for week in range(1, 10):
        sales.append(
            make_sale(week_end(week), 40 if week == 5 else 20, sold_to_nbr="complete")
        )
        if week != 5:
            sales.append(make_sale(week_end(week), 20, sold_to_nbr="steady"))
        if week not in (2, 5):
            sales.append(make_sale(week_end(week), 20, sold_to_nbr="patchy"))
    result_df = estimate_missing_weeks(
        *make_dfs(spark, pos=sales, calendar=fiscal_calendar())
    )
    assert values(result_df.drop("src_nm")) == [("steady", week_end(5), 1, 40)]


def test_held_out_week_estimates_approximate_actual_total(spark, data_root):
    pos, calendar = read_tables(spark, data_root / "sf0.1", "pos", "calendar")
    is_held_out = F.xxhash64("sold_to_nbr", "fisc_yr_wk") % 25 == 0
    join_keys = ["src_nm", "sold_to_nbr", "fisc_wk_end_dt"]
    held_out_df = pos.where(is_held_out).join(calendar, "fisc_yr_wk")
    actuals_df = held_out_df.groupBy(join_keys).agg(
        F.sum("sale_val").cast("double").alias("sale_val")
    )
    joined_pdf = (
        estimate_missing_weeks(pos.where(~is_held_out), calendar)
        .join(actuals_df, join_keys)
        .toPandas()
    )
    assert len(joined_pdf) > 1000
    assert joined_pdf.estimated_val.sum() == pytest.approx(
        joined_pdf.sale_val.sum(), rel=0.05
    )


def test_projected_sales_are_closer_to_final_total_than_loaded_sales(spark, data_root):
    pos, calendar = read_tables(spark, data_root / "sf0.1", "pos", "calendar")
    sales_df = pos.where("fisc_dt <= '2024-02-24'")
    projection_df = project_late_sales(
        sales_df.where("load_ts < '2024-03-02'"), calendar
    )
    recent_df = projection_df.where("fisc_wk_end_dt > '2024-01-27'")
    loaded_total, projected_total = recent_df.agg(
        F.sum("loaded_val"), F.sum("expected_val")
    ).first()
    (final_total,) = (
        sales_df.where("fisc_dt > '2024-01-27' AND sale_val > 0")
        .agg(F.sum("sale_val"))
        .first()
    )
    assert abs(projected_total - float(final_total)) < (final_total - loaded_total) / 2
