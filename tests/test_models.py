"""Model tests using held-out sales, brute-force results and synthetic data with known effects."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    fiscal_calendar,
    make_dfs,
    make_posting,
    product,
    make_sale,
    make_store,
    week_end,
)
from tests.support import assert_matches_sql, assert_same_rows, connect_duckdb, values
from tillweek.definitions import expand_sql
from tillweek.plans import models
from tillweek.plans.models.delisting import SCORING_DATE, score_delisting
from tillweek.plans.models.elasticity import estimate_elasticity
from tillweek.plans.models.forecast import LAST_TRAINING_WEEK, forecast_demand
from tillweek.plans.models.recommendations import LAST_TRAINING_DAY, recommend_products
from tillweek.plans.models.segments import segment_stores
from tillweek.plans.models.trade_return import estimate_trade_returns
from tillweek.sources.inputs import read_tables

MATCHED_SALES_SQL = """
    FROM pos SEMI JOIN accounts USING (sold_to_nbr) SEMI JOIN products USING (gtin)
    WHERE fisc_dt IS NOT NULL AND sale_qty > 0
"""


@pytest.fixture
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture
def small_dir(data_root):
    return str(data_root / "sf0.01")


def test_elasticity_is_estimated_within_stores(spark):
    # Within a store, units scale with 1 / price**2, although the higher-priced store sells more.
    sales = [
        make_sale(
            week_end(week),
            price * price_level * base_qty // price**2,
            base_qty // price**2,
            sold_to_nbr=store_id,
        )
        for store_id, price_level, base_qty in [("small", 1, 16), ("large", 3, 1600)]
        for week, price in enumerate([1, 2, 4])
    ]
    sales += [
        make_sale(week_end(week), 3 * week, week, gtin="steady") for week in (1, 2)
    ]
    tables = make_dfs(
        spark, pos=sales, products=[product()], calendar=fiscal_calendar()
    )
    elasticities = dict(values(estimate_elasticity(*tables), "category", "elasticity"))
    assert elasticities == {"CRACKERS": pytest.approx(-2), "NA": None}


def test_forecast_outperforms_13_week_mean_baseline(spark, large_dir):
    forecast_df = models.demand_forecast(spark, large_dir)
    sql = """
        WITH weeks AS (
            SELECT *, (fisc_wk_end_dt - DATE '2024-06-29') // 7 AS week FROM {{calendar_sales}}
            WHERE retlr_nm IS NOT NULL AND sale_qty > 0 AND week BETWEEN -12 AND 8
        ),
        series AS (
            SELECT retlr_nm, category, sum(sale_qty) / 13 AS mean, unnest(range(1, 9)) AS week
            FROM weeks WHERE week <= 0 GROUP BY retlr_nm, category
        )
        SELECT retlr_nm, category, DATE '2024-06-29' + 7 * week::INTEGER AS fisc_wk_end_dt,
            coalesce(sum(sale_qty), 0)::BIGINT AS actual_qty, mean AS mean_13_qty
        FROM series LEFT JOIN weeks USING (retlr_nm, category, week) GROUP BY ALL
    """
    assert_matches_sql(forecast_df.drop("forecast_qty"), expand_sql(sql), large_dir)
    forecast_pdf = forecast_df.toPandas()
    assert (
        np.isfinite(forecast_pdf.forecast_qty).all()
        and (forecast_pdf.forecast_qty >= 0).all()
    )
    errors = (
        forecast_pdf[["forecast_qty", "mean_13_qty"]]
        .sub(forecast_pdf.actual_qty, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_qty < 0.95 * errors.mean_13_qty


def test_forecast_has_no_future_data_leakage(spark, small_dir):
    pos, products, calendar = read_tables(
        spark, small_dir, "pos", "products", "calendar"
    )
    training_weeks_df = calendar.where(F.col("fisc_wk_end_dt") <= LAST_TRAINING_WEEK)
    histories = [pos, pos.join(training_weeks_df, "fisc_yr_wk", "left_semi")]
    forecasts = (forecast_demand(history, products, calendar) for history in histories)
    assert_same_rows(*(forecast_df.drop("actual_qty") for forecast_df in forecasts))


def test_forecast_learns_seasonality_from_earlier_years(spark):
    # The summer peak appears two and three years back; the intervening year has no sales.
    weeks = [*range(-170, -80), *range(-20, 9)]
    sales = [
        make_sale(week_end(26 + n), qty=100 + 10 * max((n + 20) % 52 - 8, 0))
        for n in weeks
    ]
    tables = make_dfs(
        spark, pos=sales, products=[product()], calendar=fiscal_calendar()
    )
    forecast_pdf = forecast_demand(*tables, last_week=week_end(26)).toPandas()
    assert list(forecast_pdf.forecast_qty) == pytest.approx(
        list(forecast_pdf.actual_qty), rel=0.05
    )


def test_segments_have_low_inertia_and_correct_metrics(spark, large_dir):
    sql = """SELECT sold_to_nbr, category, sum(sale_val)::DOUBLE AS amount
        FROM {{categorised_sales}} SEMI JOIN accounts USING (sold_to_nbr)
        WHERE sale_val > 0 GROUP BY ALL"""
    category_sales = connect_duckdb(large_dir).sql(expand_sql(sql)).df()
    sales = category_sales.pivot(
        index="sold_to_nbr", columns="category", values="amount"
    ).fillna(0)
    segments_pdf = (
        models.store_segments(spark, large_dir)
        .toPandas()
        .set_index("sold_to_nbr")
        .sort_index()
    )
    assert segments_pdf.index.equals(sales.index)
    assert np.allclose(segments_pdf.sale_val.astype(float), sales.sum(axis=1))
    assert (segments_pdf.top_category == sales.idxmax(axis=1)).all()

    profiles = sales.div(sales.sum(axis=1), axis=0)
    centroids = profiles.groupby(segments_pdf.segment_nbr).mean()
    assert list(centroids.index) == [1, 2, 3, 4, 5, 6]
    squared_distances = ((profiles.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert np.allclose(
        segments_pdf.distance,
        squared_distances[range(len(segments_pdf)), segments_pdf.segment_nbr - 1],
    )
    assert (
        np.isclose(segments_pdf.distance, squared_distances.min(axis=1)).mean() >= 0.95
    )
    assert (
        segments_pdf.distance.sum()
        <= 0.8 * ((profiles - profiles.mean()) ** 2).values.sum()
    )


def test_fewer_profiles_than_segments(spark):
    sales = [
        make_sale(),
        make_sale(gtin=None),
        make_sale(sold_to_nbr="ST2"),
        make_sale(sold_to_nbr="unknown"),
    ]
    stores = [make_store(), make_store(), make_store("ST2")]
    segments_df = segment_stores(
        *make_dfs(spark, pos=sales, accounts=stores, products=[product()])
    )
    assert values(segments_df, "sale_val", "top_category", "distance") == [
        (10, "CRACKERS", 0),
        (20, "CRACKERS", 0),
    ]


def test_recommendations_rank_new_products_and_outperform_random_baseline(
    spark, large_dir
):
    sql = f"SELECT DISTINCT sold_to_nbr, gtin, fisc_dt <= '{LAST_TRAINING_DAY}' {MATCHED_SALES_SQL}"
    training_by_store, held_out_by_store = {}, {}
    for store_id, gtin, is_training in connect_duckdb(large_dir).sql(sql).fetchall():
        (training_by_store if is_training else held_out_by_store).setdefault(
            store_id, set()
        ).add(gtin)
    catalogue = set().union(*training_by_store.values())

    recs_pdf = (
        models.assortment_recommendations(spark, large_dir)
        .toPandas()
        .sort_values("rec_rank")
    )
    assert set(recs_pdf.sold_to_nbr) == set(training_by_store)
    expected_random_hits = 0
    for store_id, store_recs in recs_pdf.groupby("sold_to_nbr"):
        candidates, held_out = catalogue - training_by_store[
            store_id
        ], held_out_by_store.get(store_id, set())
        assert list(store_recs.rec_rank) == list(range(1, 11))
        assert len(set(store_recs.gtin) & candidates) == 10
        assert list(zip(-store_recs.score, store_recs.gtin)) == sorted(
            zip(-store_recs.score, store_recs.gtin)
        )
        assert list(store_recs.sold_later) == [
            gtin in held_out for gtin in store_recs.gtin
        ]
        expected_random_hits += 10 * len(held_out & candidates) / len(candidates)
    assert recs_pdf.sold_later.sum() >= 5 * expected_random_hits


def test_recommends_all_candidates_when_fewer_than_limit(spark):
    sales = [
        make_sale("2023-01-01", gtin=gtin) for gtin in ("G1", "G2", "G3", "unknown")
    ]
    sales += [
        make_sale("2023-01-01", sold_to_nbr="ST2"),
        make_sale(sold_to_nbr="ST2", gtin="G3"),
    ]
    dimensions = {
        "accounts": [make_store(), make_store("ST2")],
        "products": map(product, ["G1", "G2", "G3"]),
    }
    recs_df = recommend_products(*make_dfs(spark, pos=sales, **dimensions))
    assert values(recs_df.drop("score")) == [
        ("ST2", 1, "G2", False),
        ("ST2", 2, "G3", True),
    ]


def test_recommendations_have_no_future_data_leakage(spark, small_dir):
    pos, *dimensions = read_tables(spark, small_dir, "pos", "accounts", "products")
    histories = [pos, pos.where(F.col("fisc_dt") <= LAST_TRAINING_DAY).repartition(3)]
    assert_same_rows(
        *(recommend_products(h, *dimensions).drop("sold_later") for h in histories)
    )


def test_delisting_risk_meets_auc_threshold(spark, large_dir):
    scored_df = models.delisting_risk(spark, large_dir)
    sql = f"""
        SELECT sold_to_nbr, gtin,
            sum(sale_qty) FILTER (day BETWEEN -90 AND 0)::BIGINT AS recent_qty,
            count(*) FILTER (day BETWEEN 1 AND 91) = 0 AS stopped
        FROM (SELECT *, fisc_dt - DATE '{SCORING_DATE}' AS day {MATCHED_SALES_SQL})
        GROUP BY ALL HAVING recent_qty > 0
    """
    assert_matches_sql(scored_df.drop("risk"), sql, large_dir)
    scored_pdf = scored_df.toPandas()
    assert scored_pdf.risk.between(0, 1).all()
    num_positives = scored_pdf.stopped.sum()
    num_negatives = (~scored_pdf.stopped).sum()
    roc_auc = (
        scored_pdf.risk.rank()[scored_pdf.stopped].mean() - (num_positives + 1) / 2
    ) / num_negatives
    assert roc_auc >= 0.78


def test_delisting_risk_has_no_future_data_leakage(spark, small_dir):
    pos, *dimensions = read_tables(spark, small_dir, "pos", "accounts", "products")
    histories = [pos, pos.where(F.col("fisc_dt") <= SCORING_DATE)]
    assert_same_rows(
        *(
            score_delisting(history, *dimensions).drop("stopped")
            for history in histories
        )
    )


def test_delisting_risk_falls_back_to_recency_without_history(spark):
    sales = [make_sale(SCORING_DATE), make_sale("2024-03-01", gtin="G2")]
    tables = make_dfs(
        spark, pos=sales, accounts=[make_store()], products=[product(), product("G2")]
    )
    assert values(score_delisting(*tables), "gtin", "risk") == [
        ("G1", 0),
        ("G2", 85 / 91),
    ]


def generate_trade_history(returns, carry_over):
    """Generate account histories where seasonality and price confound the return on trade spend.

    Accounts spend more in high season and when prices are low, both of which also increase sales.
    """
    rng, ledger, sales = random.Random(6), [], []
    period_ends = {
        week["fisc_yr_pd"]: week["fisc_wk_end_dt"]
        for week in fiscal_calendar(2022, 2024)
    }
    for account_id, account_return in enumerate(returns):
        prev_trade_delta = 0
        for period_key, end_date in period_ends.items():
            seasonality = math.sin(period_key % 1000 * math.pi / 6)
            log_price = rng.uniform(-0.1, 0.1)
            trade_delta = (
                0.01 * seasonality - 0.2 * log_price + rng.uniform(-0.08, 0.08)
            )
            effects = (
                0.2 * seasonality
                - log_price
                + account_return * trade_delta
                + carry_over * prev_trade_delta
            )
            net = 1000 * (0.8 + effects + rng.gauss(0, 0.005))
            prev_trade_delta = trade_delta
            gross = net / (0.8 - trade_delta)
            posting_keys = {
                "plan_to_nbr": str(account_id),
                "fisc_yr": period_key // 1000,
                "period": period_key % 1000,
            }
            amounts = {
                "NET SALES": net,
                "GROSS SALES": gross,
                "TRADE": gross - net,
                "UNITS": "n/a",
            }
            ledger += [
                make_posting(str(v), meas_nm=name, **posting_keys)
                for name, v in amounts.items()
            ]
            sales.append(
                make_sale(
                    end_date,
                    round(1000 * math.exp(log_price), 2),
                    sold_to_nbr=str(account_id),
                )
            )
    accounts = [
        make_store(str(account_id), f"{account_id:010d}")
        for account_id in range(len(returns))
    ]
    return {
        "ledger": [*ledger, make_posting(plan_to_nbr=None)],
        "pos": sales,
        "accounts": accounts,
    }


def test_trade_returns_recover_known_effects_despite_confounders(spark):
    returns, carry_over = [0.2, 1.2] * 20, 0.3
    history = generate_trade_history(returns, carry_over)
    tables = make_dfs(
        spark, **history, products=[product()], calendar=fiscal_calendar()
    )
    result_pdf = estimate_trade_returns(*tables).toPandas().sort_values("plan_to_nbr")
    assert list(result_pdf.spend_return) == pytest.approx(
        [r + carry_over for r in returns], abs=0.15
    )
    assert result_pdf.carry_over.iloc[0] == pytest.approx(carry_over, abs=0.05)
    assert result_pdf.own_weight.between(0.9, 1).all()


def test_accounts_with_insufficient_history_fall_back_to_market_return(spark):
    history = generate_trade_history([0.2, 1.2] * 3, 0.3)
    amounts = {"GROSS SALES": "10", "TRADE": "2", "NET SALES": "8"}
    history["ledger"] += [
        make_posting(amount, period=period, meas_nm=name, plan_to_nbr="77")
        for period in (1, 2, 3)
        for name, amount in amounts.items()
    ]
    history["ledger"] += [make_posting("5", meas_nm="TRADE", plan_to_nbr="88")]
    tables = make_dfs(
        spark, **history, products=[product()], calendar=fiscal_calendar()
    )
    fallback_df = estimate_trade_returns(*tables).where("spend_return = market_return")
    assert values(
        fallback_df, "plan_to_nbr", "observations", "trade_spend", "own_weight"
    ) == [
        ("0000000077", 0, 6, 0),
        ("0000000088", 0, 5, 0),
    ]


def test_trade_return_is_null_for_constant_trade_rate(spark):
    ledger = [
        make_posting(str(base_amount * period), period=period, meas_nm=name)
        for period in range(1, 9)
        for name, base_amount in {"GROSS SALES": 10, "TRADE": 2, "NET SALES": 8}.items()
    ]
    dimensions = {"accounts": [], "products": [], "calendar": fiscal_calendar()}
    result_df = estimate_trade_returns(
        *make_dfs(spark, ledger=ledger, pos=[], **dimensions)
    )
    assert values(result_df, "observations", "spend_return") == [(8, None)]
