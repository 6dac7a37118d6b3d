"""Tests that task sizes and shuffles stay bounded as sales data grows. All sales are synthetic."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    append_parquet_files,
    fiscal_calendar,
    make_posting,
    product,
    make_sale,
    make_store,
    week_end,
)
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    get_physical_plan,
    settings,
)
from tests.work import recorded_work
from tillweek.definitions import load_sql_definition
from tillweek.operators.changes import ChangeLog, apply_changes
from tillweek.plans.ingest.quarantine import QUARANTINE, publish_with_quarantine
from tillweek.plans.ingest.validation import validate_sales
from tillweek.plans.summary.incremental import IncrementalSummary
from tillweek.plans.summary.keyed_totals import sum_by_hash_key
from tillweek.plans.summary.refresh import SummaryInputs, refresh_summary
from tillweek.reports import REPORTS

SALES_ROW_COUNT = 24_000
SMALL_ROW_LIMIT = 1_500

# Only two partitions per shuffle, with a target partition size of at most 1,000 sales rows.
UNDERPARTITIONED_CONF = {
    "spark.sql.shuffle.partitions": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
}


def made_up_sale(number):
    keys = {"sold_to_nbr": f"ST{number % 20}", "gtin": f"G{number // 20 % 10}"}
    return make_sale(week_end(30 - number // 200), number % 97, **keys)


@pytest.fixture(scope="module")
def sales_dir(tmp_path_factory):
    return append_parquet_files(
        tmp_path_factory.mktemp("sales"),
        pos=map(made_up_sale, range(SALES_ROW_COUNT)),
        accounts=[make_store(f"ST{number}") for number in range(20)],
        products=[
            product(f"G{number}", comrcl_catg_cd=f"C{number}") for number in range(10)
        ],
        calendar=fiscal_calendar(),
        ledger=[make_posting()],
    )


@pytest.fixture
def outgrown(spark):
    with settings(spark, UNDERPARTITIONED_CONF):
        yield spark


def assert_sales_section_matches(summary_df, data_dir):
    columns = REPORTS["section_sales_value"](summary_df.sparkSession, data_dir).columns
    section_df = summary_df.where(F.col("sectn_nm") == "SALES_VALUE").select(columns)
    assert_matches_sql(section_df, load_sql_definition("section_sales_value"), data_dir)


def test_partitioned_summary_bounds_task_size_and_file_count(
    outgrown, sales_dir, tmp_path
):
    inputs = SummaryInputs.read(outgrown, sales_dir)
    with recorded_work(outgrown, tmp_path) as metrics:
        summary_df = refresh_summary(
            inputs, str(tmp_path / "summary"), partitioned=True
        )
    assert metrics.most_rows_fetched < SMALL_ROW_LIMIT
    assert (
        max(Counter(Path(file).parent for file in summary_df.inputFiles()).values())
        <= 5
    )
    assert_sales_section_matches(summary_df, sales_dir)


def test_partitioned_sales_join_large_store_master_without_reshuffle(
    outgrown, sales_dir, monkeypatch
):
    monkeypatch.setattr("tillweek.operators.hot_keys.fits_broadcast", lambda _: False)
    monkeypatch.setattr("tillweek.plans.summary.outline.MAX_ROWS_PER_KEY", 0)
    df = REPORTS["section_sales_value"](outgrown, sales_dir)
    with settings(outgrown, LARGE_DATA_CONF):
        plan = get_physical_plan(df.select("*"))
        assert_matches_sql(
            df.select("*"), load_sql_definition("section_sales_value"), sales_dir
        )
    assert plan.count("Exchange shufflepartitionid") == 2
    assert "hashpartitioning(sold_to_nbr" not in plan


@pytest.mark.parametrize("name", ["pos_enriched", "summary_overcount"])
def test_partitioned_join_handles_edge_case_rows(
    spark, awkward_dir, large_plans, monkeypatch, name
):
    monkeypatch.setattr("tillweek.plans.summary.outline.usual_tasks", lambda _: 0)
    assert_matches_sql(
        REPORTS[name](spark, awkward_dir), load_sql_definition(name), awkward_dir
    )


def test_initial_load_is_shuffled_only_twice(outgrown, sales_dir, tmp_path):
    job = IncrementalSummary(
        outgrown, str(tmp_path / "state"), str(tmp_path / "summary")
    )
    with recorded_work(outgrown, tmp_path) as metrics:
        summary_df = job.update("first", SummaryInputs.read(outgrown, sales_dir))
    assert metrics.shuffled_rows < 2.2 * SALES_ROW_COUNT
    assert metrics.most_rows_fetched < SALES_ROW_COUNT / 5
    assert_sales_section_matches(summary_df, sales_dir)


def measure_report(name, spark, data_dir, metrics_dir):
    """Run a report, assert that it matches its SQL definition and return its task metrics."""
    with recorded_work(spark, metrics_dir) as metrics:
        assert_matches_sql(
            REPORTS[name](spark, data_dir), load_sql_definition(name), data_dir
        )
    return metrics


def test_snapshot_backfill_bounds_task_size(outgrown, sales_dir, tmp_path):
    metrics = measure_report("sales_value_backfill", outgrown, sales_dir, tmp_path)
    assert metrics.most_rows_fetched < SMALL_ROW_LIMIT


def test_summary_publish_bounds_task_size(outgrown, sales_dir, tmp_path):
    with recorded_work(outgrown, tmp_path) as metrics:
        summary_df = REPORTS["weekly_summary"](outgrown, sales_dir)
    assert metrics.most_rows_fetched < SMALL_ROW_LIMIT
    assert_sales_section_matches(summary_df, sales_dir)


def test_csv_export_bounds_task_size(outgrown, sales_dir, tmp_path):
    metrics = measure_report("summary_csv_export", outgrown, sales_dir, tmp_path)
    assert metrics.most_rows_fetched < SMALL_ROW_LIMIT


@pytest.mark.parametrize("words", [None, 1])
def test_large_change_log_shuffles_few_unchanged_records(
    spark, tmp_path, monkeypatch, words
):
    if words:
        monkeypatch.setattr("tillweek.operators.joins.MAX_FILTER_WORDS", words)
    records_df = spark.range(SALES_ROW_COUNT).select(
        F.nullif("id", F.lit(1)).alias("key")
    )
    changes_df = spark.range(0, SALES_ROW_COUNT, 100).selectExpr(
        "id AS key", "'D' AS op_cd", "0 AS at", "id"
    )
    with settings(spark, LARGE_DATA_CONF), recorded_work(spark, tmp_path) as metrics:
        remaining = apply_changes(
            records_df, changes_df, ChangeLog(("key",), ("key",), "at", "id")
        ).collect()
    expected = [None, *(number for number in range(2, SALES_ROW_COUNT) if number % 100)]
    assert Counter(row.key for row in remaining) == Counter(expected)
    assert (metrics.shuffled_rows < SALES_ROW_COUNT / 10) == (words is None)


def test_keyed_totals_join_bounds_task_size(outgrown, sales_dir, tmp_path):
    _, pos, accounts, products, calendar = SummaryInputs.read(outgrown, sales_dir)
    single_category_df = products.withColumn("comrcl_catg_cd", F.lit("C"))
    with recorded_work(outgrown, tmp_path) as metrics:
        totals = sum_by_hash_key(pos, accounts, single_category_df, calendar).collect()
    assert metrics.most_rows_fetched < SMALL_ROW_LIMIT
    assert {row.row_count for row in totals} == {200}


@pytest.fixture(scope="module")
def restated_dir(tmp_path_factory):
    sales = [made_up_sale(number) for number in range(SALES_ROW_COUNT)]
    corrections = [
        row
        | {
            "restate_id": n,
            "op_cd": "UD"[n % 2],
            "issued_ts": row["load_ts"],
            "sale_qty": 7,
        }
        for n, row in enumerate(sales[::101])
    ]
    tables = {
        "pos": sales,
        "pos_restatements": corrections,
        "calendar": fiscal_calendar(),
    }
    return append_parquet_files(tmp_path_factory.mktemp("restated"), **tables)


def test_restatement_merge_avoids_shuffling_unchanged_sales(
    spark, restated_dir, tmp_path, large_plans
):
    metrics = measure_report("pos_restatement_merge", spark, restated_dir, tmp_path)
    assert metrics.shuffled_rows < SALES_ROW_COUNT / 5


def test_store_subtotals_are_partitioned_by_store(outgrown, sales_dir):
    df = REPORTS["sales_value_subtotals"](outgrown, sales_dir)
    final_exchange, store_exchange, *_ = (
        line for line in get_physical_plan(df).splitlines() if "Exchange" in line
    )
    assert "sold_to_nbr" not in final_exchange
    assert (
        "hashpartitioning(sold_to_nbr" in store_exchange
        and "REPARTITION_BY_NUM" in store_exchange
    )
    assert_matches_sql(df, load_sql_definition("sales_value_subtotals"), sales_dir)


def test_archive_write_avoids_sort(spark, sales_dir, tmp_path):
    with recorded_work(spark, tmp_path) as metrics:
        df = REPORTS["pos_conformed_archive"](spark, sales_dir)
    assert metrics.most_memory < 100 * SALES_ROW_COUNT
    assert_matches_sql(df, load_sql_definition("pos_conformed_archive"), sales_dir)


def test_resend_deduplication_shuffles_once_and_bounds_task_size(
    outgrown, sales_dir, tmp_path
):
    metrics = measure_report("stream_drop_resends", outgrown, sales_dir, tmp_path)
    assert metrics.shuffled_rows < 1.5 * SALES_ROW_COUNT
    assert metrics.most_rows_fetched < SALES_ROW_COUNT / 5


def test_restatement_preview_avoids_shuffling_unchanged_sales(
    spark, restated_dir, tmp_path, large_plans
):
    metrics = measure_report("restatement_impact", spark, restated_dir, tmp_path)
    assert metrics.shuffled_rows < SALES_ROW_COUNT / 5


def test_quarantine_write_avoids_sort_with_default_writer_config(spark, tmp_path):
    session = spark.newSession()
    session.conf.unset("spark.sql.maxConcurrentOutputFileWriters")
    with recorded_work(spark, tmp_path) as metrics:
        table = publish_with_quarantine(
            session.range(SALES_ROW_COUNT), F.col("id") % 10 > 0, str(tmp_path / "rows")
        )
    assert metrics.most_memory == 0
    assert (table.read().count(), table.read(QUARANTINE).count()) == (
        SALES_ROW_COUNT,
        SALES_ROW_COUNT // 10,
    )
    assert session.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_week_pairing_bounds_task_size(outgrown, sales_dir, tmp_path):
    metrics = measure_report("paired_weeks", outgrown, sales_dir, tmp_path)
    assert metrics.most_rows_fetched < SMALL_ROW_LIMIT


def test_balanced_year_over_year_bounds_task_size(outgrown, sales_dir, tmp_path):
    metrics = measure_report(
        "pos_year_over_year_balanced", outgrown, sales_dir, tmp_path
    )
    assert metrics.most_rows_fetched < SALES_ROW_COUNT / 5


def test_sales_enrichment_bounds_task_size(outgrown, sales_dir, tmp_path):
    metrics = measure_report("pos_enriched", outgrown, sales_dir, tmp_path)
    assert metrics.most_rows_fetched < SMALL_ROW_LIMIT


def test_week_availability_bounds_task_size(outgrown, sales_dir, tmp_path):
    metrics = measure_report("week_availability", outgrown, sales_dir, tmp_path)
    assert metrics.most_rows_fetched < SMALL_ROW_LIMIT


def test_year_over_year_bounds_task_size(outgrown, sales_dir, tmp_path):
    metrics = measure_report("pos_year_over_year", outgrown, sales_dir, tmp_path)
    assert metrics.most_rows_fetched < SMALL_ROW_LIMIT


def test_filling_defaults_bounds_task_size(outgrown, sales_dir, tmp_path):
    metrics = measure_report("weeks_with_defaults", outgrown, sales_dir, tmp_path)
    assert metrics.most_rows_fetched < SMALL_ROW_LIMIT


@pytest.mark.parametrize("task_size", ["64m", "100b"])
def test_sales_validation_joins_large_master_tables_without_sort(
    spark, awkward_dir, task_size
):
    conf = LARGE_DATA_CONF | {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": task_size
    }
    with settings(spark, conf):
        validated_df = validate_sales(*SummaryInputs.read(spark, awkward_dir)[1:])
        plan = get_physical_plan(validated_df)
        failed_df = validated_df.where(F.col("failed_rules") != "")
        assert_matches_sql(
            failed_df, load_sql_definition("pos_validation"), awkward_dir
        )
    assert "Sort" not in plan
    assert plan.count("ShuffledHashJoin") == 2
    assert ("REPARTITION_BY_NUM" in plan) == (task_size == "100b")
