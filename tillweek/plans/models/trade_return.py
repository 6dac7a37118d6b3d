"""Estimate the return on each account's trade spend.

Trade spend is accrued on sales, so the two are correlated even if the spend has no effect. The
model therefore uses the trade rate, spend divided by gross sales. It regresses net sales,
normalized by mean gross sales, on the current rate, the lagged rate (carry-over) and log shelf
price. All variables are demeaned by series and by category and period to control for account size
and seasonality.

The return is incremental net sales per unit of spend at average volume. At 0 the spend breaks even
in net sales, and at -1 none of it is recovered. It is an association, not a causal estimate.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillweek.config import NOT_APPLICABLE
from tillweek.functions.amounts import (
    sum_amounts,
    sum_amounts_or_zero,
    measure_sums,
    safe_divide,
    sum_or_zero,
)
from tillweek.functions.columns import not_null, fill_null, positive
from tillweek.functions.fiscal import PERIODS_PER_YEAR, key_number, key_year
from tillweek.operators.joins import lookup_join
from tillweek.plans.dimensions import with_account, with_category
from tillweek.plans.finance.margins import sum_measures
from tillweek.plans.selections import select_calendar_sales, select_elapsed_postings
from tillweek.sources.inputs import read_tables
from tillweek.sources.scratch import stage

# Shorter series are excluded because their baseline cannot be separated from the factor effects.
MIN_PERIODS = 6
FACTORS = ("rate", "previous_rate", "price")

_OBSERVATION_KEY = ("plan_to_nbr", "category", "fisc_yr_pd")
_VARIABLES = (*FACTORS, "sales")
_MIN_VARIATION = 1e-12


def compute_log_shelf_prices(
    pos: DataFrame, accounts: DataFrame, products: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute the log shelf price per pound by account, category and period."""
    measures = ["sale_val", "sale_vol_lb_val"]
    sales = select_calendar_sales(
        pos, calendar, known=["sold_to_nbr"], above_zero=measures
    )
    store_sales = (
        with_category(
            sales.select("sold_to_nbr", "gtin", "fisc_yr_pd", *measures), products
        )
        .groupBy("sold_to_nbr", "category", "fisc_yr_pd")
        .agg(*measure_sums(*measures))
    )
    log_price = F.log(
        safe_divide(sum_amounts("sale_val"), sum_amounts("sale_vol_lb_val"))
    )
    return (
        with_account(store_sales, accounts)
        .groupBy(*_OBSERVATION_KEY)
        .agg(log_price.alias("price"))
    )


def sum_periods(ledger: DataFrame) -> DataFrame:
    """Aggregate ledger measures by account, category, currency and elapsed period."""
    postings = select_elapsed_postings(ledger).where(not_null("plan_to_nbr"))
    postings = postings.withColumn(
        "category", fill_null(F.upper("catg_nm"), NOT_APPLICABLE)
    )
    return sum_measures(postings, *_OBSERVATION_KEY, "val_curr_cd")


def build_demeaned_observations(
    period_totals: DataFrame, prices: DataFrame, min_periods: int
) -> DataFrame:
    """Build observations for periods with a trade rate in [0, 1], demeaned within each series."""
    period_nbr = key_year("fisc_yr_pd") * PERIODS_PER_YEAR + key_number("fisc_yr_pd")
    ordered_window = Window.partitionBy(
        "plan_to_nbr", "category", "val_curr_cd"
    ).orderBy("period_nbr")
    series_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        period_totals.where(not_null("fisc_yr_pd"))
        .withColumns(
            {
                "rate": safe_divide("trade_spend", "gross_sales"),
                "period_nbr": period_nbr,
            }
        )
        .where(positive("net_sales") & F.col("rate").between(0, 1))
        .join(prices, list(_OBSERVATION_KEY), "left")
        .withColumns(
            {
                "periods": F.count("*").over(series_window),
                "sales": safe_divide(
                    "net_sales", F.avg("gross_sales").over(series_window)
                ),
                "previous_rate": F.first("rate").over(
                    ordered_window.rangeBetween(-1, -1)
                ),
            }
        )
        .where(F.col("periods") >= min_periods)
        .select(
            *_OBSERVATION_KEY,
            *(
                fill_null(F.col(c) - F.avg(c).over(series_window), 0.0).alias(c)
                for c in _VARIABLES
            ),
        )
    )


def _remove_seasonality(observations: DataFrame) -> DataFrame:
    """Subtract each variable's mean per category and period."""
    group_keys = ["category", "fisc_yr_pd"]
    means = observations.groupBy(*group_keys).agg(
        *(F.avg(c).alias(f"mean_{c}") for c in _VARIABLES)
    )
    enriched = lookup_join(observations, means, group_keys, "inner")
    return enriched.withColumns(
        {name: F.col(name) - F.col(f"mean_{name}") for name in _VARIABLES}
    )


def _fit_pooled_regression(observations: DataFrame) -> dict[str, float]:
    """Fit pooled OLS over all accounts and return the coefficients of non-constant factors.

    Only one row of cross-product sums is collected to the driver.
    """
    sums = observations.agg(
        *(sum_or_zero(F.col(a) * F.col(b)) for a in FACTORS for b in _VARIABLES)
    ).first()
    moments = np.reshape(sums, (len(FACTORS), len(_VARIABLES)))
    varying_idx = np.flatnonzero(moments.diagonal() > _MIN_VARIATION)
    coefs, *_ = np.linalg.lstsq(
        moments[np.ix_(varying_idx, varying_idx)], moments[varying_idx, -1], rcond=1e-10
    )
    return {
        FACTORS[index]: float(coef)
        for index, coef in zip(varying_idx, coefs, strict=True)
    }


def estimate_trade_returns(
    ledger: DataFrame,
    pos: DataFrame,
    accounts: DataFrame,
    products: DataFrame,
    calendar: DataFrame,
    min_periods: int = MIN_PERIODS,
) -> DataFrame:
    """Estimate the return on trade spend for every account with elapsed postings.

    ``market_return`` comes from a pooled regression and includes ``carry_over``. Each account's
    slope on the residuals is added with the shrinkage weight ``own_weight``: between-account
    variance divided by the sum of that and the slope's sampling variance. Accounts with little
    history therefore stay near the market return. Those without a series of at least
    ``min_periods`` get the market return, with weight 0 and zero ``observations``.

    Returns are null if no trade rate ever varied. The ``trade_spend`` and ``net_sales`` totals
    cover all elapsed postings. Currencies are separate series, but are summed without conversion
    in those totals.
    """
    period_totals = stage(sum_periods(ledger))
    prices = compute_log_shelf_prices(pos, accounts, products, calendar)
    observations = stage(
        build_demeaned_observations(period_totals, prices, min_periods)
    )
    deseasonalized = _remove_seasonality(observations)
    coefs = _fit_pooled_regression(deseasonalized)
    residual = F.col("sales") - sum(F.col(name) * coef for name, coef in coefs.items())

    sum_squares = F.sum(F.col("rate") ** 2)
    sum_products = F.sum(F.col("rate") * residual)
    slope = F.when(
        (sum_squares > _MIN_VARIATION) & (F.count("*") > 2), sum_products / sum_squares
    )
    residual_ss = F.greatest(F.sum(residual**2) - slope * sum_products, F.lit(0.0))
    sampling_variance = F.when(
        slope.isNotNull(), residual_ss / (F.count("*") - 2) / sum_squares
    )
    slopes = stage(
        deseasonalized.groupBy("plan_to_nbr").agg(
            F.count("*").alias("observations"),
            slope.alias("slope"),
            (sampling_variance + _MIN_VARIATION).alias("noise"),
        )
    )
    between_variance = _estimate_between_account_variance(slopes)
    account_weight = fill_null(
        between_variance / (between_variance + F.col("noise")), 0.0
    )
    carry_over = F.lit(coefs.get("previous_rate", 0.0))
    market_return = F.lit(coefs.get("rate")).cast("double") + carry_over
    amount_sums = (
        sum_amounts_or_zero(name).alias(name) for name in ("trade_spend", "net_sales")
    )
    account_totals = period_totals.groupBy("plan_to_nbr").agg(*amount_sums)
    return account_totals.join(slopes, "plan_to_nbr", "left").select(
        "plan_to_nbr",
        fill_null("observations", 0).alias("observations"),
        "trade_spend",
        "net_sales",
        (market_return + account_weight * fill_null("slope", 0.0)).alias(
            "spend_return"
        ),
        account_weight.alias("own_weight"),
        market_return.alias("market_return"),
        carry_over.alias("carry_over"),
    )


def _estimate_between_account_variance(slopes: DataFrame) -> float:
    """Estimate the variance of the true slopes using the DerSimonian-Laird (1986) estimator."""
    weight, slope = 1 / F.col("noise"), F.col("slope")
    cochran_q = F.sum(weight * slope**2) - F.sum(weight * slope) ** 2 / F.sum(weight)
    scale = F.sum(weight) - F.sum(weight**2) / F.sum(weight)
    variance = F.when(
        F.count(slope) > 1, safe_divide(cochran_q - (F.count(slope) - 1), scale)
    )
    return slopes.agg(F.greatest(variance, F.lit(0.0))).first()[0]


def trade_spend_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each account's incremental net sales per unit of trade spend.

    Controls for seasonality and shelf price.
    """
    tables = read_tables(
        spark, data_dir, "ledger", "pos", "accounts", "products", "calendar"
    )
    return estimate_trade_returns(*tables)
