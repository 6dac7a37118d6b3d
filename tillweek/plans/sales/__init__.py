"""Sales performance of stores, retailers and categories."""

from tillweek.plans.sales.shares import category_share
from tillweek.plans.sales.stores import rolling_week_totals, same_store_growth
from tillweek.plans.sales.subtotals import sales_value_subtotals
from tillweek.plans.sales.to_date import pos_to_date_totals, top_movers

__all__ = [
    "category_share",
    "pos_to_date_totals",
    "rolling_week_totals",
    "sales_value_subtotals",
    "same_store_growth",
    "top_movers",
]
