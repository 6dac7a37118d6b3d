"""Ingestion, validation and restatement of raw fact data."""

from tillweek.plans.ingest.archive import pos_conformed_archive
from tillweek.plans.ingest.cycle import delivery_to_summary
from tillweek.plans.ingest.deliveries import pos_latest_delivery
from tillweek.plans.ingest.feed_choice import pos_single_feed
from tillweek.plans.ingest.ledger_amounts import ledger_typed_load
from tillweek.plans.ingest.restatements import pos_restatement_merge, restatement_impact
from tillweek.plans.ingest.validation import pos_validation

__all__ = [
    "delivery_to_summary",
    "ledger_typed_load",
    "pos_conformed_archive",
    "pos_latest_delivery",
    "pos_restatement_merge",
    "pos_single_feed",
    "pos_validation",
    "restatement_impact",
]
