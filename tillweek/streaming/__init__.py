"""Tables updated incrementally by Structured Streaming as files arrive."""

from tillweek.streaming.feeds import stream_cutoff_release, stream_delivery_monitor
from tillweek.streaming.records import (
    stream_drop_resends,
    stream_restatement_upsert,
    stream_selling_runs,
)
from tillweek.streaming.totals import (
    stream_account_category_sales,
    stream_weekly_totals,
    stream_year_over_year,
)

__all__ = [
    "stream_account_category_sales",
    "stream_cutoff_release",
    "stream_delivery_monitor",
    "stream_drop_resends",
    "stream_restatement_upsert",
    "stream_selling_runs",
    "stream_weekly_totals",
    "stream_year_over_year",
]
