"""Forecasting, segmentation and effect estimation models trained on sales history."""

from tillweek.plans.models.delisting import delisting_risk
from tillweek.plans.models.elasticity import price_elasticity
from tillweek.plans.models.forecast import demand_forecast
from tillweek.plans.models.recommendations import assortment_recommendations
from tillweek.plans.models.segments import store_segments
from tillweek.plans.models.trade_return import trade_spend_return

__all__ = [
    "assortment_recommendations",
    "delisting_risk",
    "demand_forecast",
    "price_elasticity",
    "store_segments",
    "trade_spend_return",
]
