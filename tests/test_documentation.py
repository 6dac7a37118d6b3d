"""Tests that the documentation stays in sync with the reports and reporting rules."""

import json
import re
from pathlib import Path

from tillweek.config import ReportingRules
from tillweek.reports import REPORTS

REPO_ROOT = Path(__file__).resolve().parents[1]


def read(relative_path):
    return (REPO_ROOT / relative_path).read_text(encoding="utf-8")


def test_all_reports_are_documented():
    documented = re.findall(
        r"^\| `(\w+)` \|", read("README.md") + read("docs/tracing.md"), re.M
    )
    assert set(REPORTS) <= set(documented)


def test_readme_example_rules_are_valid():
    (example,) = re.findall(r"```json(.*?)```", read("README.md"), re.S)
    assert ReportingRules.from_mapping(json.loads(example)) != ReportingRules()
