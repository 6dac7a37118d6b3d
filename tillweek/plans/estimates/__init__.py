"""Low-cost estimates over large datasets, using sketches, counts and samples."""

from tillweek.plans.estimates.heavy_hitters import approx_heavy_hitters
from tillweek.plans.estimates.late_sales import late_sales_projection
from tillweek.plans.estimates.missing_weeks import missing_week_estimates
from tillweek.plans.estimates.panel import store_panel_sample
from tillweek.plans.estimates.price_tiers import approx_price_quantiles
from tillweek.plans.estimates.reach import approx_rolling_reach, approx_stores_selling

__all__ = [
    "approx_heavy_hitters",
    "approx_price_quantiles",
    "approx_rolling_reach",
    "approx_stores_selling",
    "late_sales_projection",
    "missing_week_estimates",
    "store_panel_sample",
]
