"""Individual steps of the summary, each applying one rule in isolation to the full input.

These reports call the same code as the summary. Use them to debug an unexpected value, or to
preview the effect of a rule change before it reaches the published table.
"""

from tillweek.plans.steps.filters import (
    active_stores,
    allowed_channel_stores,
    closing_quarter_postings,
    current_window_sales,
    ended_period_postings,
    identified_stores,
    reported_unit_postings,
    required_feed_sales,
    sales_rows_with_account,
    year_ago_window_sales,
)
from tillweek.plans.steps.joins import (
    named_postings,
    paired_weeks,
    weeks_with_end_dates,
    weeks_with_products,
    weeks_with_routed_accounts,
    weeks_with_stores,
)
from tillweek.plans.steps.labels import (
    classified_postings,
    credited_accounts,
    postings_with_period_keys,
    sales_with_section_tags,
    shown_account_names,
    week_availability,
)
from tillweek.plans.steps.storage import (
    closing_net_sales,
    committed_sales_section,
    conformed_ledger_section,
    delivered_sales,
    fiscal_weeks,
    ledger_postings,
    product_master,
    refreshed_ledger_totals,
    store_master,
)
from tillweek.plans.steps.totals import (
    account_period_measures,
    account_quarter_counts,
    closing_keys,
    closing_period_end,
    closing_quarter_totals,
    closing_year_totals,
    current_weeks,
    cutoff_date,
    eligible_account_names,
    padded_sections,
    reached_feed_dates,
    stacked_timeframes,
    year_ago_weeks,
)
from tillweek.plans.steps.values import (
    calendar_keys,
    ledger_period_keys,
    padded_account_numbers,
    paired_week_labels,
    parsed_amounts,
    sales_row_hashes,
    split_week_keys,
    stamped_ledger_section,
    totals_in_pounds,
    trimmed_identifiers,
    upper_case_store_labels,
    weeks_with_defaults,
    window_bounds,
    year_ago_report_years,
)

__all__ = [
    "account_period_measures",
    "account_quarter_counts",
    "active_stores",
    "allowed_channel_stores",
    "calendar_keys",
    "classified_postings",
    "closing_keys",
    "closing_net_sales",
    "closing_period_end",
    "closing_quarter_postings",
    "closing_quarter_totals",
    "closing_year_totals",
    "committed_sales_section",
    "conformed_ledger_section",
    "credited_accounts",
    "current_weeks",
    "current_window_sales",
    "cutoff_date",
    "delivered_sales",
    "eligible_account_names",
    "ended_period_postings",
    "fiscal_weeks",
    "identified_stores",
    "ledger_period_keys",
    "ledger_postings",
    "named_postings",
    "padded_account_numbers",
    "padded_sections",
    "paired_week_labels",
    "paired_weeks",
    "parsed_amounts",
    "postings_with_period_keys",
    "product_master",
    "reached_feed_dates",
    "refreshed_ledger_totals",
    "reported_unit_postings",
    "required_feed_sales",
    "sales_row_hashes",
    "sales_rows_with_account",
    "sales_with_section_tags",
    "shown_account_names",
    "split_week_keys",
    "stacked_timeframes",
    "stamped_ledger_section",
    "store_master",
    "totals_in_pounds",
    "trimmed_identifiers",
    "upper_case_store_labels",
    "week_availability",
    "weeks_with_defaults",
    "weeks_with_end_dates",
    "weeks_with_products",
    "weeks_with_routed_accounts",
    "weeks_with_stores",
    "window_bounds",
    "year_ago_report_years",
    "year_ago_weeks",
    "year_ago_window_sales",
]
