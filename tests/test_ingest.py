"""Tests for the stored output and rerun behaviour of ingestion, validation and corrections."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    append_parquet_files,
    parse_date,
    fiscal_calendar,
    make_df,
    make_dfs,
    money,
    make_posting,
    make_sale,
)
from tests.support import assert_matches_sql, assert_same_rows, values
from tillweek.definitions import load_sql_definition
from tillweek.operators.changes import apply_changes
from tillweek.plans.ingest import ledger_typed_load, pos_validation
from tillweek.plans.ingest.archive import PeriodArchive, normalise_keys
from tillweek.plans.ingest.deliveries import keep_latest_deliveries
from tillweek.plans.ingest.feed_choice import keep_preferred_feed
from tillweek.plans.ingest.feed_files import load_feed_files
from tillweek.plans.ingest.quarantine import ACCEPTED, QUARANTINE
from tillweek.plans.ingest.restatements import RESTATEMENTS
from tillweek.plans.master.changes import STORE_CHANGES
from tillweek.sources.inputs import read_table, read_tables
from tillweek.sources.published import PublishedTable
from tillweek.sources.schemas import SALE_COLUMNS


def make_feed_line(**overrides):
    """Build a synthetic feed file line, with optional field overrides to inject bad values."""
    fields = dict(
        zip(SALE_COLUMNS, "a|2024-02-29|2024009|R|1|2|EACH|1.5|3|0.25".split("|"))
    )
    return "|".join((fields | overrides).values())


MALFORMED_LINES = {
    make_feed_line(retlr_nm='"A|B"'): "field_count",
    "a|2024-02-29": "field_count",
    " ": "field_count",
    make_feed_line(gtin="  ", fisc_dt="never"): "missing_key",
    make_feed_line(fisc_dt="2023-02-29", sale_qty="x"): "bad_date",
    make_feed_line(fisc_dt="2024-2-9"): "bad_date",
    make_feed_line(fisc_dt="0000-01-01"): "bad_date",
    make_feed_line(sale_qty="1.0"): "bad_number",
    make_feed_line(sale_val="1.005"): "bad_number",
    make_feed_line(sale_val="+1"): "bad_number",
    make_feed_line(sale_val="1" * 17): "bad_number",
    make_feed_line(sale_vol_lb_val="1 "): "bad_number",
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes files to a landing directory and runs the loader."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_and_load(**files):
        for name, lines in files.items():
            (landing_dir / f"{name}.psv").write_text("\n".join(lines), encoding="utf-8")
        return load_feed_files(spark, str(landing_dir), f"{tmp_path}/loaded")

    return write_and_load


def test_feed_lines_are_parsed_or_quarantined_with_first_error(deliver):
    header = "|".join(SALE_COLUMNS)
    padded = make_feed_line(retlr_nm=' "Zélune ', sale_val=" ", sale_qty="-2")
    accepted_df, quarantined_df = deliver(
        monday=[header, padded, "", header, *MALFORMED_LINES]
    )
    assert values(accepted_df) == [
        (
            "a",
            parse_date("2024-02-29"),
            "2024009",
            '"Zélune',
            "1",
            "2",
            "EACH",
            None,
            -2,
            money("0.25"),
        )
    ]
    assert values(quarantined_df, "rejected_line", "reject_reason") == sorted(
        MALFORMED_LINES.items()
    )
    assert quarantined_df.first().file_path.endswith("monday.psv")


def test_valid_boundary_values_are_stored(deliver):
    min_line = make_feed_line(fisc_dt="0001-01-01")
    max_line = make_feed_line(fisc_dt="9999-12-31", sale_val="9" * 16 + ".99")
    assert values(
        deliver(monday=[min_line, max_line]).accepted, "fisc_dt", "sale_val"
    ) == [
        (parse_date("0001-01-01"), money("1.5")),
        (parse_date("9999-12-31"), money("9999999999999999.99")),
    ]


def test_only_new_feed_files_are_loaded(deliver):
    assert [df.count() for df in deliver()] == [0, 0]
    assert [
        df.count() for df in deliver(monday=[make_feed_line(), make_feed_line(), "cut"])
    ] == [2, 1]
    assert [df.count() for df in deliver()] == [2, 1]
    assert [df.count() for df in deliver(tuesday=[make_feed_line()])] == [3, 1]


def test_union_of_accepted_and_quarantined_sales_equals_input(
    spark, awkward_dir, tmp_path
):
    quarantined_df = pos_validation(spark, awkward_dir, str(tmp_path))
    accepted_df = PublishedTable(spark, tmp_path).read(ACCEPTED)
    assert set(values(accepted_df, "failed_rules")) == {""}
    combined_df = accepted_df.union(quarantined_df).drop("failed_rules")
    assert_same_rows(combined_df, read_table(spark, awkward_dir, "pos"))


def test_unparseable_postings_are_quarantined_with_raw_values(spark, tmp_path):
    postings = [
        make_posting(" 1e2 ", None),
        make_posting("n/a"),
        make_posting("", meas_nm="UNITS"),
    ]
    ledger_typed_load(
        spark, append_parquet_files(tmp_path, ledger=postings), f"{tmp_path}/typed"
    )
    table = PublishedTable(spark, f"{tmp_path}/typed")
    assert values(table.read(ACCEPTED), "actl_val", "yr_ago_val") == [(100, None)]
    assert values(table.read(QUARANTINE), "actl_meas_val", "load_status") == [
        ("", "unreadable"),
        ("n/a", "blocking"),
    ]


def test_normalise_keys_is_idempotent(spark, awkward_dir):
    pos, calendar = read_tables(spark, awkward_dir, "pos", "calendar")
    normalised_df = normalise_keys(pos, calendar)
    assert_same_rows(normalise_keys(normalised_df, calendar), normalised_df)


def test_reload_overwrites_only_selected_partitions(spark, tmp_path):
    def make_normalised_df(value, *dates):
        sales = [make_sale(sale_date, value) for sale_date in dates]
        return normalise_keys(*make_dfs(spark, pos=sales, calendar=fiscal_calendar()))

    archive = PeriodArchive(spark, tmp_path)
    archive.load(make_normalised_df(1, "2024-01-10", "2024-02-10", "2024-03-10", None))
    original_files = archive.read(2024001, None).inputFiles()
    assert sorted(Path(path).parent.name for path in original_files) == [
        "part=2024001",
        "part=none",
    ]

    archive.reload(
        make_normalised_df(2, "2024-01-10", "2024-02-10"), periods=[2024002, 2024003]
    )
    stored_rows = values(archive.read(), "fisc_yr_pd", "sale_val")
    assert stored_rows == [(None, 1), (2024001, 1), (2024002, 2)]
    assert sorted(archive.read(2024001, None).inputFiles()) == sorted(original_files)


def test_large_period_is_written_by_multiple_tasks(spark, tmp_path):
    period_df = spark.range(80_000, numPartitions=8).withColumn(
        "fisc_yr_pd", F.lit(2024001)
    )
    archive = PeriodArchive(spark, tmp_path)
    archive.load(period_df)
    assert len(archive.read(2024001).inputFiles()) == 8


def test_fallback_feed_is_used_only_where_preferred_feed_has_no_rows(spark):
    fallback_feed = {"src_nm": "pos_feed_b"}
    expected_rows = [
        make_sale("2024-06-25", 1),
        make_sale("2024-06-25", 1),
        make_sale("2024-07-07", 2, **fallback_feed),
    ]
    expected_rows += [
        make_sale(value=3, sold_to_nbr=""),
        make_sale(value=4, sold_to_nbr="", **fallback_feed),
    ]
    expected_rows += [make_sale(value=5, src_nm=None)]
    pos = make_df(
        spark,
        "pos",
        [*expected_rows, make_sale("2024-06-30", 9, gtin="G2", **fallback_feed)],
    )
    assert values(keep_preferred_feed(pos), "sale_val") == [1, 1, 2, 3, 4, 5]
    assert values(keep_preferred_feed(pos, ["feed_b"]), "sale_val") == [2, 3, 4, 5, 9]


def test_latest_deliveries_match_sql_with_skewed_keys(spark, awkward_dir, large_plans):
    latest_df = keep_latest_deliveries(
        read_table(spark, awkward_dir, "pos"), max_rows_per_key=3
    )
    assert_matches_sql(
        latest_df, load_sql_definition("pos_latest_delivery"), awkward_dir
    )


@pytest.mark.parametrize(
    "tables, log",
    [
        (("pos", "pos_restatements"), RESTATEMENTS),
        (("accounts", "account_changes"), STORE_CHANGES),
    ],
)
def test_apply_changes_is_idempotent(spark, awkward_dir, tables, log):
    base_df, changes_df = read_tables(spark, awkward_dir, *tables)
    updated_df = apply_changes(base_df, changes_df, log)
    assert_same_rows(apply_changes(updated_df, changes_df, log), updated_df)
