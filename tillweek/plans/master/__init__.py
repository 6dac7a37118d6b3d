"""Store and product master data and its change history."""

from tillweek.plans.master.changes import (
    account_history,
    account_master_upsert,
    sales_by_account_as_was,
)
from tillweek.plans.master.identity import barcode_lineage_sales, store_identity_groups

__all__ = [
    "account_history",
    "account_master_upsert",
    "barcode_lineage_sales",
    "sales_by_account_as_was",
    "store_identity_groups",
]
