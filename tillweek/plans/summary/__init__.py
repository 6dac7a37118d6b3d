"""The weekly sales summary, its pipeline stages, and the jobs that maintain and export it."""

from tillweek.plans.summary.accounts import eligible_accounts
from tillweek.plans.summary.backfill import sales_value_backfill
from tillweek.plans.summary.cutoff import feed_cutoff_status
from tillweek.plans.summary.enrichment import pos_enriched
from tillweek.plans.summary.export import summary_csv_export
from tillweek.plans.summary.ledger import (
    ledger_commercial_category,
    ledger_timeframes,
    ledger_wide,
)
from tillweek.plans.summary.refresh import weekly_summary
from tillweek.plans.summary.sections import (
    section_sales_performance,
    section_sales_value,
)
from tillweek.plans.summary.year_over_year import pos_weekly_windows, pos_year_over_year

__all__ = [
    "eligible_accounts",
    "feed_cutoff_status",
    "ledger_commercial_category",
    "ledger_timeframes",
    "ledger_wide",
    "pos_enriched",
    "pos_weekly_windows",
    "pos_year_over_year",
    "sales_value_backfill",
    "section_sales_performance",
    "section_sales_value",
    "summary_csv_export",
    "weekly_summary",
]
