"""Test input reading, table publishing and staging."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df, make_posting
from tests.support import list_staging_dirs, values
from tillweek.sources.inputs import is_table_name, read_input
from tillweek.sources.published import PublishedTable
from tillweek.sources.scratch import (
    restage,
    get_checkpoint_dir,
    stage,
    temporary_stages,
)
from tillweek.sources.storage import StoragePath
from tillweek.sources.targets import publish, read_target


@pytest.fixture
def table(spark, tmp_path):
    return PublishedTable(spark, tmp_path)


def make_failing_df(spark):
    """Build a DataFrame whose last partition fails after the others have been written."""
    id_or_error = F.when(F.col("id") < 99, F.col("id")).otherwise(
        F.raise_error("made to fail")
    )
    return spark.range(100, numPartitions=10).select(id_or_error.alias("id"))


@pytest.mark.parametrize("location", ["pos", "sales.pos", "main.sales.pos"])
def test_is_table_name_accepts_identifiers(location):
    assert is_table_name(location)


@pytest.mark.parametrize(
    "location", ["./pos", "/data/pos", "hdfs://host/pos", "pos.parquet"]
)
def test_is_table_name_rejects_paths(location):
    assert not is_table_name(location)


def test_catalog_ledger_allows_numeric_amounts_and_extra_columns(spark):
    ledger_df = make_df(spark, "ledger", [make_posting()])
    numeric_df = ledger_df.withColumns(
        {"actl_meas_val": F.lit(2.5), "note": F.lit("x")}
    )
    numeric_df.select(sorted(numeric_df.columns)).createOrReplaceTempView(
        "numeric_ledger"
    )
    result_df = read_input(spark, "ledger", "numeric_ledger")
    assert result_df.dtypes == ledger_df.dtypes
    assert values(result_df, "actl_meas_val") == ["2.5"]


def test_read_input_rejects_missing_required_column(spark, tmp_path):
    incomplete_df = make_df(spark, "ledger", [make_posting()]).drop("meas_nm")
    incomplete_df.createOrReplaceTempView("short_ledger")
    incomplete_df.write.parquet(f"{tmp_path}/ledger")
    for location in ("short_ledger", f"{tmp_path}/ledger"):
        with pytest.raises(ValueError, match="meas_nm"):
            read_input(spark, "ledger", location)


def test_read_fails_before_first_commit(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_reader_keeps_snapshot_when_new_version_is_published(spark, table):
    first_commit = table.replace(spark.range(2))
    snapshot_df = table.read()
    table.replace(spark.range(5, 6))
    assert (
        values(snapshot_df, "id") == values(table.read(at=first_commit), "id") == [0, 1]
    )
    assert values(table.read(), "id") == [5]
    assert [Path(folder).name for folder in table.superseded_folders()] == [
        first_commit.folders["all"]
    ]


@pytest.mark.parametrize("split", [False, True])
def test_replace_with_empty_df_clears_rows_and_preserves_columns(spark, table, split):
    table.replace(spark.range(2))
    table.replace(spark.range(0), F.col("id").cast("string") if split else "all")
    assert (table.read().columns, table.read().count()) == (["id"], 0)


def test_failed_write_leaves_table_unchanged_and_no_orphan_files(
    spark, table, tmp_path
):
    table.replace(spark.range(2))
    original_files = set(tmp_path.rglob("*.parquet"))
    with pytest.raises(Exception, match="made to fail"):
        table.replace(make_failing_df(spark).coalesce(1))
    assert values(table.read(), "id") == [0, 1]
    assert set(tmp_path.rglob("*.parquet")) == original_files


def test_orphan_files_from_killed_job_are_ignored(spark, table, tmp_path):
    table.replace(spark.range(2))
    # Simulate a killed job: an uncommitted data directory and a truncated commit file.
    spark.range(9).write.parquet(f"{tmp_path}/data-unfinished")
    (tmp_path / "_commits" / "00000002.json.0123.draft").write_text(
        '{"version": 2, "fol'
    )
    assert values(table.read(), "id") == [0, 1]
    assert table.replace(spark.range(1)).version == 2
    assert values(table.read(), "id") == [0]


def test_partitions_are_overwritten_independently(spark, table):
    parity = F.when(F.col("id") % 2 == 0, "even: a/b").otherwise("odd")
    table.replace(spark.range(4), parity)
    table.put(spark.range(6, 7), parity, notes={"step": 2})
    assert values(table.read(), "id") == [1, 3, 6]
    assert values(table.read("even: a/b"), "id") == [6]
    table.put(spark.range(8, 9), "extra", replacing=["odd"])
    assert values(table.read(), "id") == [6, 8]
    assert table.latest().notes == {"step": 2}


def test_commit_file_is_never_overwritten(spark, tmp_path):
    path = StoragePath(spark, tmp_path) / "commit.json"
    path.create_text("first")
    with pytest.raises(FileExistsError):
        path.create_text("second")
    assert path.read_text() == "first"
    assert StoragePath(spark, tmp_path).names() == ["commit.json"]


def test_catalog_table_is_replaced_atomically(spark):
    spark.range(2).write.saveAsTable("existing_target")
    with pytest.raises(Exception, match="made to fail"):
        publish(make_failing_df(spark), "existing_target")
    assert values(spark.table("existing_target"), "id") == [0, 1]
    for row_id in (5, 7):
        publish(spark.range(row_id, row_id + 1), "existing_target")
        assert values(spark.sql("SELECT * FROM existing_target"), "id") == [row_id]


def with_partition_columns(df):
    """Add two partition columns, including values that must be escaped in directory names."""
    label = F.element_at(
        F.lit(["a=b/c", None, "plain"]), (F.col("id") % 3 + 1).cast("int")
    )
    return df.select(
        label.alias("label"), "id", F.date_from_unix_date(F.lit(7)).alias("day")
    )


@pytest.mark.parametrize(
    "name, layout",
    [
        ("as_json", "USING json"),
        ("as_csv", "USING csv OPTIONS (sep '|', header true)"),
        ("bucketed", "USING parquet CLUSTERED BY (id) INTO 4 BUCKETS"),
        ("parted", "USING parquet PARTITIONED BY (label, day)"),
        (
            "parted_orc",
            "USING orc PARTITIONED BY (label) CLUSTERED BY (id) INTO 2 BUCKETS",
        ),
    ],
)
def test_catalog_table_preserves_layout_and_survives_failed_write(spark, name, layout):
    def get_ddl():
        return (
            spark.sql(f"SHOW CREATE TABLE {name}").first()[0].partition("LOCATION")[0]
        )

    spark.sql(f"CREATE TABLE {name} (label STRING, id BIGINT, day DATE) {layout}")
    original_ddl = get_ddl()
    original_files = publish(with_partition_columns(spark.range(6)), name).inputFiles()
    with pytest.raises(Exception, match="made to fail"):
        publish(with_partition_columns(make_failing_df(spark)), name)
    assert values(spark.table(name), "label", "id", "day") == values(
        with_partition_columns(spark.range(6))
    )
    assert values(publish(with_partition_columns(spark.range(9, 11)), name)) == values(
        with_partition_columns(spark.range(9, 11))
    )
    assert values(spark.table(name).where("id = 9 AND label = 'a=b/c'"), "id") == [9]
    assert publish(with_partition_columns(spark.range(0)), name).isEmpty()
    assert get_ddl() == original_ddl
    assert all(Path(unquote(urlparse(file).path)).exists() for file in original_files)
    assert not spark.catalog.listTables(pattern="*_draft_*")


def test_failed_partition_swap_is_rolled_back(spark, monkeypatch):
    original_rows = values(
        publish(with_partition_columns(spark.range(3)), "undone", ["label"])
    )
    original_sql = spark.sql

    def fail_once(statement, **kwargs):
        if "SET LOCATION" in statement:
            monkeypatch.undo()
            raise RuntimeError("made to fail")
        return original_sql(statement, **kwargs)

    monkeypatch.setattr(spark, "sql", fail_once)
    with pytest.raises(RuntimeError, match="made to fail"):
        publish(with_partition_columns(spark.range(9, 10)), "undone")
    assert values(spark.table("undone"), "label", "id", "day") == original_rows


def test_partitioned_directory_remains_readable_as_plain_parquet(spark, tmp_path):
    target_dir = f"{tmp_path}/target"
    with_partition_columns(spark.range(6)).write.partitionBy("label", "day").parquet(
        target_dir
    )
    with pytest.raises(Exception, match="made to fail"):
        publish(with_partition_columns(make_failing_df(spark)), target_dir)
    assert values(read_target(spark, target_dir), "id") == list(range(6))
    assert publish(with_partition_columns(spark.range(0)), target_dir).isEmpty()
    publish(with_partition_columns(spark.range(9, 11)), target_dir)
    actual = values(spark.read.parquet(target_dir), "label", "id", "day")
    assert actual == values(with_partition_columns(spark.range(9, 11)))
    assert len(list(Path(target_dir).glob("label=*/day=*"))) == 2


@pytest.mark.parametrize(
    "name, definition",
    [
        ("other_types", "(id STRING) USING parquet"),
        ("other_columns", "(id BIGINT, part INT) USING parquet PARTITIONED BY (part)"),
    ],
)
def test_publish_rejects_catalog_table_with_mismatched_schema(spark, name, definition):
    spark.sql(f"CREATE TABLE {name} {definition}")
    with pytest.raises(ValueError, match=name):
        publish(spark.range(1), name)


def test_staged_data_is_written_under_checkpoint_dir(spark):
    staged_df = stage(spark.range(3))
    assert values(staged_df, "id") == [0, 1, 2]
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in staged_df.inputFiles()
    )


def test_temporary_stages_are_deleted_on_exit_unless_kept(spark):
    initial_dirs = list_staging_dirs(spark)
    with temporary_stages():
        with temporary_stages() as inner_scope:
            retained_df = inner_scope.keep(stage(stage(spark.range(3)).where("id > 0")))
        assert values(retained_df, "id") == [1, 2]
        assert len(list_staging_dirs(spark) - initial_dirs) == 1
    assert list_staging_dirs(spark) == initial_dirs


def test_restage_retains_only_latest_iteration(spark):
    initial_dirs = list_staging_dirs(spark)
    df = stage(spark.range(1))
    for _ in range(3):
        df = restage(
            df, lambda previous_df: stage(previous_df).selectExpr("id + 1 AS id")
        )
        assert len(list_staging_dirs(spark) - initial_dirs) == 1
    assert values(df, "id") == [3]


def test_cluster_requires_checkpoint_dir():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=mock_context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///s"}, sparkContext=mock_context
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///s"
