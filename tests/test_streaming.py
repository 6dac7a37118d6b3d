"""Test that streams match batch results regardless of arrival order, batch size and restarts."""

import random
from datetime import UTC, datetime

import pytest

from tests.awkward import generate_edge_case_tables
from tests.builders import append_parquet_files, parse_date, fiscal_calendar, make_sale
from tests.support import assert_matches_sql, made_unreadable, values
from tillweek import streaming
from tillweek.definitions import load_sql_definition
from tillweek.reports import REPORTS
from tillweek.sources.inputs import input_path
from tillweek.sources.published import PublishedTable
from tillweek.sources.targets import read_target
from tillweek.streaming.records import DistinctRecords
from tillweek.streaming.source import read_stream
from tillweek.streaming.tables import ROCKSDB_STATE_SETTINGS

STREAMING_INPUTS = ("pos", "pos_restatements")


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that appends input rows and restarts a stream from its checkpoint."""

    def append_and_run(report, **tables):
        return report(
            spark, append_parquet_files(tmp_path / "in", **tables), f"{tmp_path}/out"
        )

    return append_and_run


def inject_commit_failure(patch, committed):
    """Make the next micro-batch fail just before or just after its table commit."""
    original_commit = PublishedTable._commit

    def failing_commit(table, previous, folders, schema, notes):
        if "batch" not in notes:
            return original_commit(table, previous, folders, schema, notes)
        if committed:
            original_commit(table, previous, folders, schema, notes)
        raise RuntimeError("made to stop")

    patch.setattr(PublishedTable, "_commit", failing_commit)


@pytest.mark.parametrize("name", streaming.__all__)
def test_stream_matches_sql_after_out_of_order_batches_and_restarts(
    spark, feed, tmp_path, monkeypatch, name
):
    tables = generate_edge_case_tables()
    streaming_tables = {table: tables.pop(table) for table in STREAMING_INPUTS}
    for rows in streaming_tables.values():
        random.Random(5).shuffle(rows)
    append_parquet_files(tmp_path / "in", **tables)

    def assert_target_is_current():
        target_df = read_target(spark, f"{tmp_path}/out").drop("cutoff_dt")
        assert_matches_sql(target_df, load_sql_definition(name), tmp_path / "in")

    feed(
        REPORTS[name], **{table: rows[0::3] for table, rows in streaming_tables.items()}
    )
    assert_target_is_current()
    with monkeypatch.context() as patch, pytest.raises(Exception, match="made to stop"):
        inject_commit_failure(patch, committed=False)
        feed(
            REPORTS[name],
            **{table: rows[1::3] for table, rows in streaming_tables.items()},
        )
    with monkeypatch.context() as patch, pytest.raises(Exception, match="made to stop"):
        inject_commit_failure(patch, committed=True)
        feed(REPORTS[name])
    assert_target_is_current()
    result_df = feed(
        REPORTS[name], **{table: rows[2::3] for table, rows in streaming_tables.items()}
    )
    assert_matches_sql(result_df, load_sql_definition(name), tmp_path / "in")
    assert_target_is_current()


def test_uses_rocksdb_state_store_without_changing_session_conf(spark, feed, tmp_path):
    feed(streaming.stream_weekly_totals, pos=[make_sale()])
    assert "RocksDB" in (tmp_path / "out" / "checkpoint" / "offsets" / "0").read_text()
    assert {spark.conf.get(key, None) for key in ROCKSDB_STATE_SETTINGS} == {None}


def test_pending_date_is_released_when_another_feed_advances_cutoff(feed):
    def ingest_and_get_released_dates(*rows):
        result_df = feed(streaming.stream_cutoff_release, pos=rows)
        return values(
            result_df.where("is_released AND src_nm = 'pos_feed_a'"), "fisc_dt"
        )

    first_date = parse_date("2024-06-01")
    second_date = parse_date("2024-06-08")
    assert (
        ingest_and_get_released_dates(make_sale(first_date), make_sale(second_date))
        == []
    )
    assert ingest_and_get_released_dates(
        make_sale("2024-06-02", src_nm="pos_feed_b")
    ) == [first_date]
    assert ingest_and_get_released_dates(
        make_sale("2024-06-09", src_nm="pos_feed_b")
    ) == [first_date, second_date]


def test_late_arriving_sale_merges_two_selling_runs(feed):
    def ingest_and_get_runs(*sale_dates):
        runs_df = feed(
            streaming.stream_selling_runs,
            pos=[make_sale(sale_date) for sale_date in sale_dates],
        )
        return values(runs_df, "first_dt", "last_dt", "row_count")

    first_date = parse_date("2024-01-01")
    at_max_gap = parse_date("2024-01-29")
    past_max_gap = parse_date("2024-02-27")
    assert ingest_and_get_runs(first_date, at_max_gap, past_max_gap) == [
        (first_date, at_max_gap, 2),
        (past_max_gap, past_max_gap, 1),
    ]
    assert ingest_and_get_runs("2024-01-30") == [(first_date, past_max_gap, 4)]


def test_stale_update_does_not_restore_deleted_record(feed):
    def apply_restatement(restate_id, operation):
        issued_ts = datetime(2024, 9, restate_id, tzinfo=UTC)
        restatement = make_sale(
            restate_id=restate_id, op_cd=operation, issued_ts=issued_ts
        )
        active_df = feed(
            streaming.stream_restatement_upsert, pos_restatements=[restatement]
        )
        return values(active_df, "restate_id")

    assert [
        apply_restatement(2, "D"),
        apply_restatement(1, "U"),
        apply_restatement(3, "U"),
    ] == [[], [], [3]]


@pytest.mark.parametrize(
    "name",
    [
        "stream_account_category_sales",
        "stream_drop_resends",
        "stream_restatement_upsert",
        "stream_weekly_totals",
        "stream_year_over_year",
    ],
)
def test_micro_batch_does_not_read_or_rewrite_other_date_partitions(
    spark, feed, tmp_path, name
):
    def ingest_sales(*sale_dates):
        restatement_fields = {
            "restate_id": 1,
            "op_cd": "U",
            "issued_ts": datetime(2024, 9, 1, tzinfo=UTC),
        }
        rows = [make_sale(sale_date, **restatement_fields) for sale_date in sale_dates]
        return feed(REPORTS[name], pos=rows, pos_restatements=rows)

    append_parquet_files(
        tmp_path / "in", accounts=[], products=[], calendar=fiscal_calendar()
    )
    ingest_sales("2024-01-07", None)
    existing_partitions = PublishedTable(spark, tmp_path / "out").parts()
    with made_unreadable(existing_partitions.values()):
        ingest_sales("2024-06-30")
    result_df = read_target(spark, f"{tmp_path}/out")
    assert (
        existing_partitions.items()
        < PublishedTable(spark, tmp_path / "out").parts().items()
    )
    assert_matches_sql(result_df, load_sql_definition(name), tmp_path / "in")


def test_compaction_limits_partition_count_and_preserves_result(spark, tmp_path):
    for qty in range(1, 6):
        append_parquet_files(tmp_path, pos=[make_sale(qty=0), make_sale(qty=qty)])
    pos_stream = read_stream(
        spark, "pos", input_path(tmp_path, "pos"), files_per_batch=1
    )
    records = DistinctRecords(pos_stream, f"{tmp_path}/records", compact_after=2)
    assert records.read().isEmpty()
    assert values(records.catch_up(), "sale_qty") == [0, 1, 2, 3, 4, 5]
    assert len(PublishedTable(spark, f"{tmp_path}/records").parts()) == 1
