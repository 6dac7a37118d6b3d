"""Test every report against its SQL on sample, edge-case and empty data, and with custom rules."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import astuple
from functools import reduce

import pytest

from tests.awkward import generate_edge_case_tables
from tests.builders import append_parquet_files, fiscal_calendar
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    get_physical_plan,
    settings,
)
from tillweek import streaming
from tillweek.config import DEFAULT_RULES, ReportingRules
from tillweek.definitions import has_sql_definition, load_sql_definition
from tillweek.plans import steps
from tillweek.reports import REPORTS, accepts_parameter
from tillweek.sources.schemas import AUDIT_COLUMNS, INPUT_SCHEMAS

# Run the edge-case dataset with large-data query plans and a different session time zone.
CONF_BY_DATASET = {
    "awkward": LARGE_DATA_CONF | {"spark.sql.session.timeZone": "America/Los_Angeles"}
}

# Names for a second fictional company, covering every spelling used in the rules, data and SQL.
NAME_REPLACEMENTS = {
    "feed_": "line_",
    "pos_line_lines": "pos_feed_lines",
    "K1": "Z1",
    "Q&V": "R&W",
    "TORVEK": "NORVIK",
    "CANADA": "MEXICO",
    "canada": "mexico",
    "INACTIVE": "DORMANT",
    "inActive": "dorMant",
    "%inactive%": "%dormant%",
    "WIP": "TBD",
    "Wip": "Tbd",
    "'wip'": "'tbd'",
}

# Maps each report with audit columns to the SQL definition of its remaining columns.
REPORTS_WITH_AUDIT_COLUMNS = {
    "weekly_summary": "unpublished_summary",
    "delivery_to_summary": "summary_after_deliveries",
    "stamped_ledger_section": "section_sales_performance",
}

CASES = [
    *(
        ("sample", name)
        for name in REPORTS
        if has_sql_definition(name) or name in REPORTS_WITH_AUDIT_COLUMNS
    ),
    *(("awkward", name) for name in REPORTS),
    *(
        ("renamed", name)
        for name, report in REPORTS.items()
        if accepts_parameter(report, "rules")
    ),
    *(("empty", name) for name in REPORTS if name not in steps.__all__),
]

UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def renamed(value):
    """Recursively apply ``NAME_REPLACEMENTS`` to all string values in ``value``."""
    if isinstance(value, str):
        return reduce(
            lambda text, replacement: text.replace(*replacement),
            NAME_REPLACEMENTS.items(),
            value,
        )
    if isinstance(value, dict):
        return {key: renamed(item) for key, item in value.items()}
    if isinstance(value, list | tuple):
        return getattr(value, "_make", type(value))(map(renamed, value))
    return value


@pytest.fixture(scope="module")
def folders(tmp_path_factory, data_root, awkward_dir):
    empty_tables = dict.fromkeys(INPUT_SCHEMAS, ()) | {"calendar": fiscal_calendar()}
    return {
        "sample": str(data_root / "sf0.01"),
        "awkward": awkward_dir,
        "renamed": append_parquet_files(
            tmp_path_factory.mktemp("renamed"), **renamed(generate_edge_case_tables())
        ),
        "empty": append_parquet_files(tmp_path_factory.mktemp("empty"), **empty_tables),
    }


def check(spark, name, tables, data_dir):
    """Run a report, compare it with its SQL definition if any, and return its physical plan."""
    definition_name = REPORTS_WITH_AUDIT_COLUMNS.get(name, name)
    sql = (
        load_sql_definition(definition_name)
        if has_sql_definition(definition_name)
        else None
    )
    kwargs = {}
    if tables == "renamed":
        sql = renamed(sql)
        kwargs = {"rules": ReportingRules(*renamed(astuple(DEFAULT_RULES)))}
    with settings(spark, CONF_BY_DATASET.get(tables, {})):
        result_df = REPORTS[name](spark, data_dir, **kwargs)
        if name in REPORTS_WITH_AUDIT_COLUMNS:
            result_df = result_df.drop(*AUDIT_COLUMNS)
        if sql:
            assert_matches_sql(result_df, sql, data_dir)
        else:
            result_df.toArrow()
        return get_physical_plan(result_df)


@pytest.fixture(scope="module")
def checks(request, spark, folders):
    """Run the selected cases concurrently, since a small report uses only one core.

    Each case gets its own SparkSession. Streams share a Python callback channel, so run serially.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_report
    ]
    with ThreadPoolExecutor(4) as batch_pool, ThreadPoolExecutor(1) as stream_pool:

        def submit_case(tables, name):
            pool = stream_pool if name in streaming.__all__ else batch_pool
            return pool.submit(check, spark.newSession(), name, tables, folders[tables])

        yield {(case["tables"], case["name"]): submit_case(**case) for case in cases}
        for pool in (batch_pool, stream_pool):
            pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables, name", CASES)
def test_report(checks, tables, name):
    plan = checks[tables, name].result()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.mark.parametrize(
    "wrong",
    [
        "SELECT 1 AS n, 0.51::DOUBLE AS x",
        "SELECT 2 AS n, 0.5::DOUBLE AS x",
        "SELECT 1 AS n, NULL::DOUBLE AS x",
        "SELECT 1::BIGINT AS n, 0.5::DOUBLE AS x",
        "SELECT 1 AS n, 0.5::DOUBLE AS x FROM range(2)",
    ],
)
def test_assert_matches_sql_detects_mismatches(spark, wrong):
    df = spark.sql("SELECT 1 AS n, 0.5D AS x")
    assert_matches_sql(df, "SELECT 1 AS n, 0.5::DOUBLE AS x", None)
    with pytest.raises(AssertionError):
        assert_matches_sql(df, wrong, None)
