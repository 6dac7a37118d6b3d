"""Data quality checks for the input tables and their source feeds."""

from tillweek.plans.quality.feeds import (
    feed_lateness,
    feed_overlap,
    store_reporting_gaps,
)
from tillweek.plans.quality.master_keys import master_key_audit
from tillweek.plans.quality.price_outliers import unit_price_outliers
from tillweek.plans.quality.profile import input_column_profile
from tillweek.plans.quality.readiness import refresh_readiness
from tillweek.plans.quality.volumes import feed_volume_alerts
from tillweek.plans.quality.year_ago_amounts import ledger_year_ago_check

__all__ = [
    "feed_lateness",
    "feed_overlap",
    "feed_volume_alerts",
    "input_column_profile",
    "ledger_year_ago_check",
    "master_key_audit",
    "refresh_readiness",
    "store_reporting_gaps",
    "unit_price_outliers",
]
