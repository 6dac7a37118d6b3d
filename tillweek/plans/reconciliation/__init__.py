"""Reconciliation reports on the summary's exclusions, double counting and hash key problems."""

from tillweek.plans.reconciliation.balanced import pos_year_over_year_balanced
from tillweek.plans.reconciliation.corrected import weekly_summary_corrected
from tillweek.plans.reconciliation.hash_keys import summary_hash_key_audit
from tillweek.plans.reconciliation.overcount import summary_overcount
from tillweek.plans.reconciliation.routed import routed_retailer_sales
from tillweek.plans.reconciliation.waterfalls import (
    ledger_exclusion_waterfall,
    pos_exclusion_waterfall,
)

__all__ = [
    "ledger_exclusion_waterfall",
    "pos_exclusion_waterfall",
    "pos_year_over_year_balanced",
    "routed_retailer_sales",
    "summary_hash_key_audit",
    "summary_overcount",
    "weekly_summary_corrected",
]
