"""Weekly unit forecasts per retailer and category.

Each forecast is a level multiplied by a seasonal index. The index is estimated per category from
all prior years, which is far more stable than a single retailer's history. The level comes from the
series' last 13 deseasonalized weeks: the average of their exponentially weighted mean, which tracks
trends, and their median, which is robust to promotion spikes. The decay rate and the strength of
seasonality are selected by a grid search, backtested on the end of the training period.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillweek.functions.columns import fill_null
from tillweek.functions.fiscal import (
    WEEKS_PER_YEAR,
    date_literal,
    weeks_after,
    weeks_between,
)
from tillweek.operators.joins import lookup_join
from tillweek.operators.quantiles import lower_median
from tillweek.plans.dimensions import with_category
from tillweek.plans.selections import select_calendar_sales
from tillweek.sources.inputs import read_tables
from tillweek.sources.scratch import stage

logger = logging.getLogger(__name__)

LAST_TRAINING_WEEK = date(2024, 6, 29)
HORIZON_WEEKS = 8
LEVEL_WEEKS = 13
BACKTESTS = 3

# Seasonal indices are smoothed over this many weeks on either side and clipped to these bounds.
SEASON_RADIUS = 3
SEASON_BOUNDS = (0.5, 2.0)

_SERIES_KEY = ("retlr_nm", "category")


class SmoothingParams(NamedTuple):
    """The weekly weight decay factor (``decay``) and seasonal index exponent (``trust``)."""

    decay: float
    trust: float


# The first candidate (no decay or seasonality) is the default when there is no backtest data.
SMOOTHING_GRID = [
    SmoothingParams(decay, trust)
    for decay in (1.0, 0.9, 0.8)
    for trust in (0.0, 0.5, 1.0)
]


def forecast_demand(
    pos: DataFrame,
    products: DataFrame,
    calendar: DataFrame,
    last_week: date = LAST_TRAINING_WEEK,
    horizon: int = HORIZON_WEEKS,
) -> DataFrame:
    """Return forecasts and actuals for ``horizon`` weeks after the week ending on ``last_week``.

    Covers series with sales in the last 13 training weeks. Later sales are only used to populate
    ``actual_qty``.
    """
    if not 0 < horizon <= WEEKS_PER_YEAR - SEASON_RADIUS:
        raise ValueError(
            "The horizon must be positive and within the reach of last year's season"
        )
    week = weeks_between(date_literal(last_week), "fisc_wk_end_dt")
    filtered_calendar = calendar.withColumn("week", week).where(
        F.col("week") <= horizon
    )
    sales = select_calendar_sales(
        pos, filtered_calendar, known=["retlr_nm"], above_zero=["sale_qty"]
    )
    weekly = stage(
        with_category(sales.select("retlr_nm", "gtin", "week", "sale_qty"), products)
        .groupBy(*_SERIES_KEY, "week")
        .agg(F.sum("sale_qty").alias("qty"))
    )
    best_params = choose_smoothing(weekly, horizon)
    logger.info("Forecasting with %s", best_params)
    return _forecast(_explode_by_origin(weekly, [0]), horizon, [best_params]).select(
        *_SERIES_KEY,
        weeks_after(date_literal(last_week), F.col("week")).alias("fisc_wk_end_dt"),
        F.col("qty").alias("actual_qty"),
        "mean_13_qty",
        "forecast_qty",
    )


def choose_smoothing(weekly: DataFrame, horizon: int) -> SmoothingParams:
    """Select the parameters with the lowest absolute error in rolling backtests up to week 0."""
    origins = [-horizon * fold for fold in range(1, BACKTESTS + 1)]
    errors = (
        _forecast(_explode_by_origin(weekly, origins), horizon, SMOOTHING_GRID)
        .groupBy("candidate")
        .agg(
            F.round(F.sum(F.abs(F.col("forecast_qty") - F.col("qty"))), 3).alias(
                "error"
            )
        )
    )
    best_row = errors.orderBy("error", "candidate").first()
    return SMOOTHING_GRID[best_row.candidate if best_row else 0]


def _explode_by_origin(weekly: DataFrame, origins: list[int]) -> DataFrame:
    """Replicate rows for each forecast ``origin``, reindexing weeks so the origin is week 0."""
    exploded = weekly.withColumn("origin", F.explode(F.lit(origins)))
    return exploded.withColumn("week", F.col("week") - F.col("origin"))


def _compute_seasonal_indices(weekly: DataFrame, horizon: int) -> DataFrame:
    """Compute each category's seasonal indices around week 0, averaged over all prior years."""
    week = F.col("week")
    year_key = ["category", "origin", "years_back"]
    start_week = -LEVEL_WEEKS - SEASON_RADIUS
    end_week = horizon + SEASON_RADIUS
    years_back = F.sequence(
        F.lit(0), F.floor((end_week - week) / WEEKS_PER_YEAR).cast("int")
    )
    year_window = Window.partitionBy(*year_key).orderBy(week)
    moving_avg = F.avg("qty").over(
        year_window.rangeBetween(-SEASON_RADIUS, SEASON_RADIUS)
    )
    lower_bound, upper_bound = map(F.lit, SEASON_BOUNDS)
    return (
        weekly.where(week <= 0)
        .groupBy("category", "origin", week)
        .agg(F.sum("qty").alias("qty"))
        .withColumn("years_back", F.explode(years_back))
        .withColumn("week", week + F.col("years_back") * WEEKS_PER_YEAR)
        .where((F.col("years_back") > 0) & week.between(start_week, end_week))
        .withColumn(
            "relative", moving_avg / F.avg("qty").over(Window.partitionBy(*year_key))
        )
        .groupBy("category", "origin", week)
        .agg(
            F.greatest(lower_bound, F.least(upper_bound, F.avg("relative"))).alias(
                "season"
            )
        )
    )


def _fill_missing_weeks(weekly: DataFrame, horizon: int) -> DataFrame:
    """Zero-fill the lookback and forecast weeks of series with sales in the lookback window."""
    week, start_week = F.col("week"), 1 - LEVEL_WEEKS
    return (
        weekly.where(week.between(start_week, horizon))
        .groupBy(*_SERIES_KEY, "origin")
        .agg(F.map_from_entries(F.collect_list(F.struct(week, "qty"))).alias("sold"))
        .where(F.array_min(F.map_keys("sold")) <= 0)
        .withColumn("week", F.explode(F.sequence(F.lit(start_week), F.lit(horizon))))
        .select(
            *_SERIES_KEY,
            "origin",
            week,
            fill_null(F.try_element_at("sold", week), 0).alias("qty"),
        )
    )


def _forecast(
    weekly: DataFrame, horizon: int, candidates: Sequence[SmoothingParams]
) -> DataFrame:
    """Forecast weeks 1 to ``horizon`` for each candidate, using history up to week 0."""
    week = F.col("week")
    decay = F.col("smoothing")[0]
    seasonal_exponent = F.col("smoothing")[1]
    param_grid = F.posexplode(F.lit([list(candidate) for candidate in candidates]))
    seasonal_indices = _compute_seasonal_indices(weekly, horizon)
    enriched = lookup_join(
        _fill_missing_weeks(weekly, horizon),
        seasonal_indices,
        ["category", "origin", "week"],
    )
    weight = F.when(week <= 0, F.pow(decay, -week))
    seasonality = F.pow(fill_null("season", 1.0), seasonal_exponent)
    window = Window.partitionBy(*_SERIES_KEY, "origin", "candidate")
    past_qty = F.when(week <= 0, F.col("qty"))
    weighted_mean = F.sum(weight * past_qty).over(window) / F.sum(
        weight * seasonality
    ).over(window)
    level = (
        weighted_mean
        + lower_median(F.collect_list(past_qty / seasonality).over(window))
    ) / 2
    return (
        enriched.repartition(*_SERIES_KEY)
        .select("*", param_grid.alias("candidate", "smoothing"))
        .withColumns(
            {
                "mean_13_qty": F.avg(past_qty).over(window),
                "forecast_qty": level * seasonality,
            }
        )
        .where(week > 0)
    )


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eight weeks of forecast and actual units for each retailer and category."""
    return forecast_demand(*read_tables(spark, data_dir, "pos", "products", "calendar"))
