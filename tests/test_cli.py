"""End-to-end tests for the CLI, from argument parsing to written output."""

import json

import pytest

from tests.builders import append_parquet_files, parse_date, make_posting
from tests.example import PRODUCTS, TABLES
from tests.support import values
from tillweek.cli import main
from tillweek.reports import REPORTS
from tillweek.sources.delimited import PublishedCsv
from tillweek.sources.targets import read_target


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command on the example data and reads its output."""
    data_dir = append_parquet_files(tmp_path / "data", **TABLES)
    target = f"{tmp_path}/target"

    def run_command(*args, output_flag="--target"):
        main([*map(str, args), "--data-dir", data_dir, output_flag, target])
        return read_target(spark, target)

    return run_command


def test_check_fails_only_on_blocking_issues(spark, tmp_path, capsys):
    main(
        [
            "check",
            "--data-dir",
            append_parquet_files(tmp_path, **TABLES | {"products": PRODUCTS * 2}),
        ]
    )
    assert "warning" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="unreadable_amounts"):
        main(
            [
                "check",
                "--data-dir",
                append_parquet_files(tmp_path, ledger=[make_posting("n/a")]),
            ]
        )


def test_refresh_and_export(spark, run, tmp_path, capsys):
    assert run("refresh").count() == 6
    main(
        ["export", "--summary", f"{tmp_path}/target", "--target", f"{tmp_path}/export"]
    )
    export = PublishedCsv(spark, tmp_path / "export")
    assert export.read().count() == 6
    assert dict(map(str.split, capsys.readouterr().out.splitlines())) == export.parts()


def test_refresh_with_custom_rules_and_cutoff(run, tmp_path):
    (tmp_path / "rules.json").write_text(json.dumps({"business_units": ["OTHER"]}))
    summary_df = run(
        "refresh", "--rules", tmp_path / "rules.json", "--cutoff", "2023-12-31"
    )
    dates = values(summary_df, "sectn_nm", "latst_data_avail_dt")
    assert set(dates) == {("SALES_VALUE", parse_date("2023-12-31"))}


def test_update(run, tmp_path):
    assert (
        run("update", "--load-name", "first", "--state", tmp_path / "state").count()
        == 6
    )


def test_backfill(run):
    assert run("backfill", "2024-06-30").count() == 4


def test_merge_totals(run, capsys):
    assert run("merge-totals").count() == 3
    assert "insert" in capsys.readouterr().out


def test_load_files(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "monday.psv").write_text(
        "a|2024-02-29|2024009|R|1|2|EACH|1.5|3|0.25"
    )
    main(
        [
            "load-files",
            "--landing",
            f"{tmp_path}/landing",
            "--target",
            f"{tmp_path}/loaded",
        ]
    )
    assert values(read_target(spark, f"{tmp_path}/loaded/accepted"), "sale_qty") == [3]


def test_run_publishes_report(run):
    assert values(
        run("run", "eligible_accounts", output_flag="--output"), "sold_to_nbr"
    ) == ["ST1", "ST2"]


def test_run_applies_custom_rules(run, tmp_path):
    (tmp_path / "rules.json").write_text(json.dumps({"excluded_channels": ["grocery"]}))
    stores_df = run(
        "run",
        "eligible_accounts",
        "--rules",
        tmp_path / "rules.json",
        output_flag="--output",
    )
    assert values(stores_df, "sold_to_nbr") == ["ST3"]


def test_run_rejects_target_for_non_persisting_report(run):
    with pytest.raises(SystemExit, match="--output"):
        run("run", "eligible_accounts")


def test_list_prints_all_reports(capsys):
    main(["list"])
    assert set(REPORTS) <= set(capsys.readouterr().out.split())


def test_partitioned_refresh_then_cycle_with_empty_deliveries(run, tmp_path):
    assert run("refresh", "--partitioned").count() == 6
    deliveries_dir = append_parquet_files(
        tmp_path, pos_feed_lines=[], pos_restatements=[], account_changes=[]
    )
    assert (
        run(
            "cycle", "--deliveries", deliveries_dir, "--state", tmp_path / "state"
        ).count()
        == 6
    )
    assert len(list((tmp_path / "target").glob("sectn_nm=*"))) == 2
