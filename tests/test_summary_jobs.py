"""Tests for the summary refresh, update, backfill, merge and export jobs, including failures."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    append_parquet_files,
    parse_date,
    make_df,
    make_posting,
    make_sale,
    make_store,
)
from tests.example import (
    CURRENT_SALE,
    CUTOFF_SALE,
    LEDGER,
    OLDEST_SALE,
    POS,
    TABLES,
    make_example_inputs,
)
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    made_unreadable,
    settings,
    list_staging_dirs,
    values,
)
from tillweek.config import DEFAULT_RULES
from tillweek.plans.ingest.cycle import HISTORY, Deliveries, run_ingest_cycle
from tillweek.plans.summary.backfill import backfill_snapshots
from tillweek.plans.summary.export import export_summary
from tillweek.plans.summary.incremental import IncrementalSummary
from tillweek.plans.summary.keyed_totals import merge_totals, sum_by_hash_key
from tillweek.plans.summary.ledger import UnreadableAmountError
from tillweek.plans.summary.outline import InvalidYearError
from tillweek.plans.summary.refresh import (
    SummaryInputs,
    build_summary,
    refresh_summary,
    sales_section,
    weekly_summary,
)
from tillweek.sources.delimited import PublishedCsv
from tillweek.sources.published import PublishedTable
from tillweek.sources.schemas import AUDIT_COLUMNS, SUMMARY_SCHEMA
from tillweek.sources.targets import publish, read_target

# Synthetic row that fails the job because its week key does not start with a year.
INVALID_SALE = make_sale("2024-06-23", fisc_yr_wk="FY24025")


def rebuild_summary(inputs):
    return build_summary(inputs).drop(*AUDIT_COLUMNS)


def test_refresh_is_idempotent_except_for_audit_columns(spark, tmp_path):
    first, second = (
        refresh_summary(make_example_inputs(spark), str(tmp_path)) for _ in range(2)
    )
    assert second.schema == SUMMARY_SCHEMA
    assert_same_rows(second.drop(*AUDIT_COLUMNS), first.drop(*AUDIT_COLUMNS))
    assert second.first().audit_cre_ts > first.first().audit_cre_ts


def test_failed_refresh_preserves_previous_summary(spark, tmp_path):
    target = str(tmp_path)
    before = refresh_summary(make_example_inputs(spark), target)
    with pytest.raises(UnreadableAmountError):
        refresh_summary(
            make_example_inputs(spark, ledger=[make_posting("n/a")]), target
        )
    with pytest.raises(Exception, match="Expected a fiscal year"):
        refresh_summary(make_example_inputs(spark, pos=[*POS, INVALID_SALE]), target)
    assert_same_rows(read_target(spark, target), before)
    assert refresh_summary(
        make_example_inputs(spark, ledger=[], pos=[]), target
    ).isEmpty()


@pytest.mark.parametrize(
    "plans", [{}, LARGE_DATA_CONF], ids=["small masters", "large masters"]
)
@pytest.mark.parametrize(
    "place",
    [
        {"sold_to_nbr": "ST3"},
        {"sold_to_nbr": "ST9"},
        {"sold_to_nbr": None},
        {"retlr_nm": "Q&V"},
    ],
    ids=["ineligible store", "unknown store", "no store", "routed retailer"],
)
def test_invalid_year_fails_every_job_even_for_excluded_sale(
    spark, tmp_path, new_job, plans, place
):
    invalid_sale = INVALID_SALE | place
    target = f"{tmp_path}/out"
    before = publish(spark.range(3), target)
    inputs = make_example_inputs(spark, pos=[*POS, invalid_sale])
    jobs = [
        lambda: sales_section(inputs),
        lambda: refresh_summary(inputs, target),
        lambda: new_job().update("monday", inputs),
    ]
    for job in jobs:
        with settings(spark, plans), pytest.raises(InvalidYearError, match="FY24025"):
            job()
    assert_same_rows(read_target(spark, target), before)


def test_invalid_year_before_both_windows_is_ignored(spark, new_job):
    inputs = make_example_inputs(
        spark, pos=[*POS, INVALID_SALE | {"fisc_dt": parse_date("2022-04-16")}]
    )
    assert (
        rebuild_summary(inputs).count()
        == new_job().update("monday", inputs).count()
        == 6
    )


def test_missing_input_column_raises_and_preserves_previous_summary(spark, tmp_path):
    other_tables = {name: rows for name, rows in TABLES.items() if name != "accounts"}
    make_example_inputs(spark).accounts.drop("tdlinx_nbr").write.parquet(
        f"{tmp_path}/accounts.parquet"
    )
    before = publish(spark.range(3), f"{tmp_path}/out")
    with pytest.raises(ValueError, match="tdlinx_nbr"):
        weekly_summary(
            spark, append_parquet_files(tmp_path, **other_tables), f"{tmp_path}/out"
        )
    assert_same_rows(read_target(spark, f"{tmp_path}/out"), before)


def test_staging_dirs_are_removed_after_successful_or_failed_refresh(
    spark, tmp_path, new_job, large_plans
):
    before = list_staging_dirs(spark)
    refreshed = refresh_summary(make_example_inputs(spark), f"{tmp_path}/full")
    updated = new_job().update("monday", make_example_inputs(spark))
    with pytest.raises(UnreadableAmountError):
        refresh_summary(
            make_example_inputs(spark, ledger=[make_posting("n/a")]), f"{tmp_path}/full"
        )
    assert list_staging_dirs(spark) == before
    assert refreshed.count() == updated.count() == 6


def test_failed_cycle_resumes_and_applies_each_delivery_once(spark, tmp_path):
    line_template = "pos_feed_a|2024-06-16|2024024|ACME|ST1|{}|EACH|5.00|1|1"
    lines = [
        (text, "a.txt")
        for text in (
            line_template.format("G1"),
            line_template.format("G9"),
            "cut|short",
        )
    ]
    restatement_fields = {
        "restate_id": 1,
        "op_cd": "U",
        "issued_ts": CURRENT_SALE["load_ts"],
    }
    renamed_store = make_store(
        sold_to_nm="New", change_id=1, op_cd="U", eff_dt=parse_date("2024-01-01")
    )
    deliveries = Deliveries(
        spark.createDataFrame(lines, "line string, file_path string"),
        make_df(
            spark,
            "pos_restatements",
            [make_sale("2024-06-16", 6, **restatement_fields)],
        ),
        make_df(spark, "account_changes", [renamed_store]),
    )

    def run_cycle(name, **overrides):
        inputs = make_example_inputs(spark, **overrides)
        return run_ingest_cycle(
            inputs, deliveries, tmp_path, f"{tmp_path}/out", cycle_name=name
        )

    with pytest.raises(UnreadableAmountError):
        run_cycle("week 26", ledger=[make_posting("n/a")])
    assert not PublishedTable(spark, tmp_path / "out").exists()
    resumed = run_cycle("week 26")
    assert PublishedTable(spark, tmp_path / HISTORY).latest().version == 1
    delivered = resumed.where(F.col("fisc_wk_end_dt") == parse_date("2024-06-16"))
    assert values(delivered, "sold_to_nm", "sale_val") == [("New", 5), ("New", 6)]
    assert_same_rows(run_cycle(None).drop(*AUDIT_COLUMNS), resumed.drop(*AUDIT_COLUMNS))
    quarantine = read_target(spark, f"{tmp_path}/quarantine")
    assert values(quarantine) == [("field_count", "cut|short", "a.txt")]


def test_inputs_and_target_can_be_catalog_tables(spark):
    inputs = make_example_inputs(spark)
    for name, df in inputs._asdict().items():
        df.drop("load_ts", "repl_gtin").write.saveAsTable(f"source_{name}")
    tables = SummaryInputs.locate(
        spark, **{name: f"source_{name}" for name in inputs._fields}
    )
    refresh_summary(tables, "default.weekly")
    assert_same_rows(
        spark.table("weekly").drop(*AUDIT_COLUMNS), rebuild_summary(inputs)
    )


def test_locate_requires_all_five_inputs(spark):
    with pytest.raises(ValueError, match="Expected locations"):
        SummaryInputs.locate(spark, pos="somewhere")


@pytest.fixture
def new_job(spark, tmp_path):
    """Return a factory for incremental job instances that share only their persisted state."""
    return lambda *rules: IncrementalSummary(
        spark, f"{tmp_path}/state", f"{tmp_path}/out", *rules
    )


def test_each_incremental_update_matches_full_rebuild(spark, awkward_dir, new_job):
    inputs = SummaryInputs.read(spark, awkward_dir)
    bounds = ["2000-01-01", "2023-11-15", "2024-07-01", "2024-07-04", "2030-01-01"]
    for start, end in zip(bounds, bounds[1:]):
        cumulative_df = inputs.pos.where(F.col("load_ts") < end)
        load_df = cumulative_df.where(F.col("load_ts") >= start)
        updated = new_job().update(start, inputs._replace(pos=load_df))
        assert_same_rows(
            updated.drop(*AUDIT_COLUMNS),
            rebuild_summary(inputs._replace(pos=cumulative_df)),
        )


def test_old_days_are_restored_when_second_feed_moves_cutoff_back(spark, new_job):
    first = new_job().update("only feed a", make_example_inputs(spark, pos=POS[1:]))
    assert OLDEST_SALE["sale_val"] not in values(first, "yr_ago_sale_val")
    second = new_job().update("feed b", make_example_inputs(spark, pos=[CUTOFF_SALE]))
    assert_same_rows(
        second.drop(*AUDIT_COLUMNS), rebuild_summary(make_example_inputs(spark))
    )


def test_load_retried_after_failure_is_applied_once(spark, new_job):
    with pytest.raises(UnreadableAmountError):
        new_job().update(
            "monday", make_example_inputs(spark, ledger=[*LEDGER, make_posting("n/a")])
        )
    for _ in range(2):
        updated = new_job().update("monday", make_example_inputs(spark))
    assert new_job().loads() == ["monday"]
    assert_same_rows(
        updated.drop(*AUDIT_COLUMNS), rebuild_summary(make_example_inputs(spark))
    )


def test_interruption_between_state_table_writes_loses_no_data(spark, new_job):
    new_job().update(
        "monday", make_example_inputs(spark, pos=[CUTOFF_SALE, CURRENT_SALE])
    )
    new_job().absorb("tuesday", make_df(spark, "pos", POS[2:4]))
    updated = new_job().update("wednesday", make_example_inputs(spark, pos=POS[4:]))
    assert_same_rows(
        updated.drop(*AUDIT_COLUMNS), rebuild_summary(make_example_inputs(spark))
    )


def test_update_handles_late_arriving_rows_and_null_weeks(spark, new_job, large_plans):
    new_sales = [
        make_sale("2024-07-07", src_nm="pos_feed_b"),
        make_sale("2023-07-01"),
        make_sale(fisc_yr_wk=None),
    ]
    new_job().update(
        "monday", make_example_inputs(spark, pos=[*POS, make_sale(fisc_yr_wk=None)])
    )
    updated = new_job().update("tuesday", make_example_inputs(spark, pos=new_sales))
    full_inputs = make_example_inputs(
        spark, pos=[*POS, make_sale(fisc_yr_wk=None), *new_sales]
    )
    assert_same_rows(updated.drop(*AUDIT_COLUMNS), rebuild_summary(full_inputs))


def test_invalid_load_is_rejected_and_can_be_corrected(spark, new_job):
    corrected_sale = make_sale("2024-06-23")
    later_sale = make_sale("2024-07-14", src_nm="pos_feed_b")
    new_job().update("monday", make_example_inputs(spark))
    for invalid_sale in (
        INVALID_SALE,
        INVALID_SALE | {"fisc_dt": parse_date("2024-07-05")},
    ):
        with pytest.raises(InvalidYearError):
            new_job().update("tuesday", make_example_inputs(spark, pos=[invalid_sale]))
    new_job().update("tuesday", make_example_inputs(spark, pos=[corrected_sale]))
    updated = new_job().update(
        "wednesday", make_example_inputs(spark, pos=[later_sale])
    )
    full_inputs = make_example_inputs(spark, pos=[*POS, corrected_sale, later_sale])
    assert_same_rows(updated.drop(*AUDIT_COLUMNS), rebuild_summary(full_inputs))


def test_replacing_load_reverts_its_rows_and_cutoff(spark, new_job):
    incorrect_sales = [
        make_sale("2024-06-09"),
        *(make_sale("2031-01-05", src_nm=f"pos_feed_{n}") for n in "ab"),
    ]
    new_job().update("monday", make_example_inputs(spark))
    new_job().update("tuesday", make_example_inputs(spark, pos=incorrect_sales))
    updated = new_job().update(
        "tuesday", make_example_inputs(spark, pos=[make_sale()]), replace=True
    )
    full_inputs = make_example_inputs(spark, pos=[*POS, make_sale()])
    assert_same_rows(updated.drop(*AUDIT_COLUMNS), rebuild_summary(full_inputs))


def test_small_load_reads_and_rewrites_only_affected_partitions(
    spark, tmp_path, new_job
):
    days, weeks = (
        PublishedTable(spark, f"{tmp_path}/state/{name}") for name in ("days", "weeks")
    )
    new_job().update("monday", make_example_inputs(spark))
    before = weeks.parts()
    late_sale = make_sale("2024-05-25")
    with made_unreadable(
        path for partition, path in days.parts().items() if partition[:3] != "021"
    ):
        updated = new_job().update(
            "tuesday", make_example_inputs(spark, pos=[late_sale])
        )
    assert [
        partition
        for partition, path in weeks.parts().items()
        if path != before[partition]
    ] == ["021"]
    assert_same_rows(
        updated.drop(*AUDIT_COLUMNS),
        rebuild_summary(make_example_inputs(spark, pos=[*POS, late_sale])),
    )


def test_daily_state_is_compacted_and_expires(spark, tmp_path, new_job):
    loads = [POS, *([make_sale("2024-07-07", src_nm="pos_feed_b")] for _ in range(9))]
    for load_id, load in enumerate(loads):
        new_job().absorb(str(load_id), make_df(spark, "pos", load))
    partitions = sorted(PublishedTable(spark, f"{tmp_path}/state/days").parts())
    assert partitions == ["021.1", "026.1", "027.10", "027.9"]
    updated = new_job().update("nothing", make_example_inputs(spark, pos=[]))
    full_inputs = make_example_inputs(
        spark, pos=[row for load in loads for row in load]
    )
    assert_same_rows(updated.drop(*AUDIT_COLUMNS), rebuild_summary(full_inputs))
    with pytest.raises(ValueError, match="are gone"):
        new_job().absorb("0", make_df(spark, "pos", [CURRENT_SALE]), replace=True)


def test_expired_day_is_dropped_from_summary_despite_unpublished_loads(spark, new_job):
    pos = [*POS, make_sale("2022-04-18")]
    later_sale = make_sale("2024-07-07", src_nm="pos_feed_b")
    new_job().update("monday", make_example_inputs(spark, pos=pos))
    new_job().absorb("tuesday", make_df(spark, "pos", [later_sale]))
    updated = new_job().update("wednesday", make_example_inputs(spark, pos=[]))
    full_inputs = make_example_inputs(spark, pos=[*pos, later_sale])
    assert_same_rows(updated.drop(*AUDIT_COLUMNS), rebuild_summary(full_inputs))


def test_rejects_state_saved_with_different_rules(spark, new_job):
    new_job().absorb("monday", make_df(spark, "pos", POS))
    with pytest.raises(ValueError, match="other rules"):
        new_job(replace(DEFAULT_RULES, routed_retailers=())).update(
            "next", make_example_inputs(spark)
        )


def test_resumed_backfill_builds_only_missing_snapshots(spark, tmp_path):
    _, pos, *dimensions = make_example_inputs(spark)
    cutoffs = [parse_date("2023-12-31"), parse_date("2024-06-30")]
    snapshots = PublishedTable(spark, tmp_path)
    with pytest.raises(Exception, match="Expected a fiscal year"):
        backfill_snapshots(
            make_df(spark, "pos", [*POS, INVALID_SALE]), *dimensions, cutoffs, tmp_path
        )
    completed_partitions = snapshots.parts()
    assert list(completed_partitions) == ["2023-12-31"]

    df = backfill_snapshots(pos, *dimensions, cutoffs, tmp_path)
    assert set(values(df, "latst_data_avail_dt")) == set(cutoffs)
    assert completed_partitions.items() < snapshots.parts().items()


def test_rebuilding_snapshot_preserves_other_snapshots(spark, tmp_path):
    _, pos, *dimensions = make_example_inputs(spark, pos=[make_sale("2023-12-31", 1)])
    first_cutoff = parse_date("2023-12-31")
    second_cutoff = parse_date("2024-03-31")
    backfill_snapshots(pos, *dimensions, [first_cutoff, second_cutoff], tmp_path)
    corrected_df = make_df(spark, "pos", [make_sale("2023-12-31", 2)])
    backfill_snapshots(
        corrected_df, *dimensions, [second_cutoff], tmp_path, rebuild=True
    )
    stored_df = PublishedTable(spark, tmp_path).read()
    assert values(stored_df, "latst_data_avail_dt", "sale_val") == [
        (first_cutoff, 1),
        (second_cutoff, 2),
    ]


def test_merge_reports_change_types_and_persists_new_totals(spark, tmp_path):
    def build_totals(*rows):
        return sum_by_hash_key(
            *make_example_inputs(spark, pos=[CURRENT_SALE, *rows])[1:]
        )

    merge_totals(
        build_totals(make_sale("2024-06-02", 1), make_sale("2024-06-09", 2)), tmp_path
    )
    new_totals = build_totals(make_sale("2024-06-09", 3), make_sale("2024-06-16", 4))
    assert values(
        merge_totals(new_totals, tmp_path), "change_cd", "old_sale_val", "new_sale_val"
    ) == [
        ("delete", 1, None),
        ("insert", None, 4),
        ("keep", 20, 20),
        ("update", 2, 3),
    ]
    assert_same_rows(PublishedTable(spark, tmp_path).read(), new_totals)
    assert values(merge_totals(new_totals, tmp_path), "change_cd") == ["keep"] * 3


def test_export_round_trips_all_values(spark, tmp_path):
    # Synthetic names covering edge cases that commonly break CSV parsing.
    names = [
        "",
        " ",
        "  a ",
        '"',
        '""',
        '"a"',
        'a,"b"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "\\",
    ]
    names += [
        '\\"',
        "\\N",
        "NA",
        "null",
        "#1",
        "\ta\t",
        "Ñandú \U0001f34e",
        "﻿a",
        "a\0b",
    ]
    names += ["x" * 70_000]
    inputs = make_example_inputs(
        spark,
        ledger=[
            make_posting("0.1", "1e-300"),
            make_posting("0.2", None),
            make_posting(None, catg_nm="BARS"),
        ],
        pos=[CURRENT_SALE, make_sale(src_nm=None), make_sale(src_nm="")],
        accounts=[make_store(sold_to_nm=name, plan_to_nm=name) for name in names],
    )
    summary = spark.createDataFrame(rebuild_summary(inputs).toArrow())
    assert values(export_summary(summary, tmp_path)) == values(summary)


def test_export_partitions_by_section_and_overwrites_previous_export(spark, tmp_path):
    export_summary(rebuild_summary(make_example_inputs(spark)), tmp_path)
    section_dirs = PublishedCsv(spark, tmp_path).parts()
    assert sorted(section_dirs) == ["SALES_PERFORMANCE", "SALES_VALUE"]
    header, line, *_ = (
        next(Path(section_dirs["SALES_VALUE"]).glob("*.csv")).read_text().splitlines()
    )
    assert header.split(",") == SUMMARY_SCHEMA.names[: -len(AUDIT_COLUMNS)]
    assert ",2024-06-30,Store One,ST1,Acme Foods,0000000042," in line

    assert (
        export_summary(
            rebuild_summary(make_example_inputs(spark, pos=[])), tmp_path
        ).count()
        == 2
    )
