"""Tests that shuffled and stored rows are compact and lossless. All test data is synthetic."""

from datetime import timedelta
from itertools import product as combinations
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    append_parquet_files,
    fiscal_calendar,
    product,
    make_sale,
    make_store,
    week_end,
)
from tests.support import assert_matches_sql
from tests.work import recorded_work
from tillweek.definitions import load_sql_definition
from tillweek.plans.summary.keyed_totals import TOTAL_COLUMNS, merge_totals
from tillweek.reports import REPORTS
from tillweek.sources.delimited import PublishedCsv
from tillweek.sources.targets import publish

MAX_BYTES_PER_ROW = 18


def generate_daily_sales():
    rng = Random(0)
    for week, store_id, day in combinations(range(-60, 30), range(30), range(7)):
        value, qty, lb = (
            rng.randrange(upper_bound) for upper_bound in (50_000, 200, 9_000)
        )
        sale_date = week_end(week) - timedelta(days=day)
        yield make_sale(
            sale_date, value / 100, qty, lb / 100, sold_to_nbr=f"ST{store_id}"
        )


def generate_boundary_sales():
    """Yield sales on both sides of the packed-row limits, with one GTIN per measure combination."""
    amounts = [None, "-0.01", 0, "21474836.46", "21474836.47", "999999999999999.99"]
    quantities = [None, -(2**63), 0, 4094, 4095, 2**63 - 1]
    weights = [None, "-0.01", 0, "10485.74", "10485.75"]
    for index, measures in enumerate(combinations(amounts, quantities, weights)):
        yield make_sale("2023-07-02", *measures, gtin=f"X{index}")


@pytest.fixture(scope="module")
def varied_dir(tmp_path_factory):
    return append_parquet_files(
        tmp_path_factory.mktemp("varied"),
        pos=[*generate_daily_sales(), *generate_boundary_sales()],
        accounts=[make_store(f"ST{store_id}") for store_id in range(30)],
        products=[product()],
        calendar=fiscal_calendar(),
    )


@pytest.fixture
def bytes_per_shuffled_row(spark, varied_dir, tmp_path):
    """Return a function that checks a report against its SQL and measures shuffle bytes per row."""

    def measure(name):
        with recorded_work(spark, tmp_path) as metrics:
            assert_matches_sql(
                REPORTS[name](spark, varied_dir), load_sql_definition(name), varied_dir
            )
        return metrics.shuffled_bytes / metrics.shuffled_rows

    return measure


def test_sales_value_backfill_shuffle_size_within_limit(bytes_per_shuffled_row):
    assert bytes_per_shuffled_row("sales_value_backfill") < MAX_BYTES_PER_ROW


def hashes(spark):
    ids_df = spark.range(50_000, numPartitions=1)
    return ids_df.select(F.md5(F.col("id").cast("string")).alias("hash_key"))


def bytes_per_stored_row(df):
    files = (Path(file.removeprefix("file:")) for file in df.inputFiles())
    return sum(file.stat().st_size for file in files) / df.count()


def test_published_md5_hash_compresses_to_near_16_bytes(spark, tmp_path):
    assert bytes_per_stored_row(publish(hashes(spark), str(tmp_path))) < 20


def test_publish_uses_session_compression_codec(spark, tmp_path):
    snappy_session = spark.newSession()
    snappy_session.conf.set("spark.sql.parquet.compression.codec", "snappy")
    (file,) = publish(hashes(snappy_session), str(tmp_path)).inputFiles()
    assert file.endswith(".snappy.parquet")


def test_csv_export_writes_zero_as_one_digit_and_round_trips(spark, tmp_path):
    literals = [
        "0D",
        "-0D",
        "10D",
        "1e-300",
        "double(NULL)",
        "0.00",
        "10.00",
        "0L",
        "'0.0'",
    ]
    df = spark.range(1, numPartitions=1).selectExpr(*literals).toDF(*"abcdefghi")
    export = PublishedCsv(spark, tmp_path)
    export.replace(df)
    (file,) = tmp_path.rglob("*.csv")
    assert file.read_text().splitlines()[1] == "0,-0.0,10.0,1.0E-300,,0,10.00,0,0.0"
    assert export.read().dtypes == df.dtypes
    assert repr(export.read().collect()) == repr(df.collect())


def test_merge_change_log_size_within_limit(spark, tmp_path):
    totals_df = hashes(spark).withColumns(dict.fromkeys(TOTAL_COLUMNS, F.lit(1)))
    changes_df = merge_totals(totals_df, tmp_path)
    assert changes_df.where(F.col("change_cd") == "insert").count() == totals_df.count()
    assert bytes_per_stored_row(changes_df) < 20


def test_paired_weeks_shuffle_size_within_limit(bytes_per_shuffled_row):
    assert bytes_per_shuffled_row("paired_weeks") < MAX_BYTES_PER_ROW


def test_pos_enriched_shuffle_size_within_limit(bytes_per_shuffled_row):
    assert bytes_per_shuffled_row("pos_enriched") < MAX_BYTES_PER_ROW


def test_week_availability_shuffle_size_within_limit(bytes_per_shuffled_row):
    assert bytes_per_shuffled_row("week_availability") < MAX_BYTES_PER_ROW


def test_pos_year_over_year_shuffle_size_within_limit(bytes_per_shuffled_row):
    assert bytes_per_shuffled_row("pos_year_over_year") < MAX_BYTES_PER_ROW


def test_weeks_with_defaults_shuffle_size_within_limit(bytes_per_shuffled_row):
    assert bytes_per_shuffled_row("weeks_with_defaults") < MAX_BYTES_PER_ROW
