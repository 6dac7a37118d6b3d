"""Ledger analysis: margins, concentration, shipments and trade spend."""

from tillweek.plans.finance.concentration import account_concentration
from tillweek.plans.finance.margins import gross_to_net_margins
from tillweek.plans.finance.running_totals import ledger_running_to_date
from tillweek.plans.finance.sell_through import (
    shipments_versus_consumption,
    trade_spend_allocation,
)

__all__ = [
    "account_concentration",
    "gross_to_net_margins",
    "ledger_running_to_date",
    "shipments_versus_consumption",
    "trade_spend_allocation",
]
