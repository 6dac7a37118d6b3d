"""Shelf prices, price indexes and promotions."""

from tillweek.plans.pricing.bridge import price_volume_mix
from tillweek.plans.pricing.indexes import category_price_index, retailer_price_levels
from tillweek.plans.pricing.unit_prices import retailer_price_gaps, weekly_unit_prices

__all__ = [
    "category_price_index",
    "price_volume_mix",
    "retailer_price_gaps",
    "retailer_price_levels",
    "weekly_unit_prices",
]
