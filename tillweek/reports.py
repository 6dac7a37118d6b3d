"""Registry of all reports, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillweek import streaming
from tillweek.plans import (
    assortment,
    estimates,
    finance,
    ingest,
    master,
    models,
    pricing,
    quality,
    reconciliation,
    sales,
    steps,
    summary,
)

# A report takes a SparkSession and a data directory. Reports that write data also take ``target``,
# and those that depend on the summary's business rules take ``rules``.
Report = Callable[..., DataFrame]

REPORT_MODULES = (
    summary,
    reconciliation,
    ingest,
    master,
    quality,
    finance,
    pricing,
    sales,
    assortment,
    estimates,
    models,
    streaming,
    steps,
)

REPORTS: dict[str, Report] = {
    name: getattr(module, name) for module in REPORT_MODULES for name in module.__all__
}


def accepts_parameter(report: Report, parameter: str) -> bool:
    """Return whether the report accepts the given optional parameter."""
    return parameter in inspect.signature(report).parameters
