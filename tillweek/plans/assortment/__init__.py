"""Assortment reports: distribution, out-of-stock gaps, launches and frequent itemsets."""

from tillweek.plans.assortment.availability import out_of_stock_gaps
from tillweek.plans.assortment.distribution import (
    distribution_and_velocity,
    distribution_voids,
)
from tillweek.plans.assortment.launches import new_product_ramp
from tillweek.plans.assortment.product_sets import frequent_assortments

__all__ = [
    "distribution_and_velocity",
    "distribution_voids",
    "frequent_assortments",
    "new_product_ramp",
    "out_of_stock_gaps",
]
