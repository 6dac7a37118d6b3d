"""Test helpers for comparing results and inspecting query plans."""

from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np

from tillweek.sources.inputs import input_path
from tillweek.sources.schemas import INPUT_SCHEMAS
from tillweek.sources.scratch import get_checkpoint_dir

# Simulate large-data plans by disabling automatic broadcast joins and AQE partition coalescing.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def connect_duckdb(data_dir=None):
    """Return an in-memory DuckDB connection with a view for each input in ``data_dir``."""
    conn = duckdb.connect()
    for name in INPUT_SCHEMAS if data_dir else ():
        path = Path(input_path(data_dir, name))
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(name)
    return conn


def _to_sorted_table(relation):
    exact_cols = [
        f'"{n}"'
        for n, dtype in zip(relation.columns, relation.types)
        if dtype != "DOUBLE"
    ]
    double_cols = [
        n for n, dtype in zip(relation.columns, relation.types) if dtype == "DOUBLE"
    ]
    sort_keys = exact_cols + [f'round("{name}", 5)' for name in double_cols]
    return relation.order(", ".join(sort_keys)).to_arrow_table(), double_cols


def _assert_relations_equal(conn, actual, expected):
    actual = conn.from_arrow(actual)
    expected = conn.from_arrow(expected)
    assert list(zip(actual.columns, actual.types)) == list(
        zip(expected.columns, expected.types)
    )
    (actual_table, double_cols), (expected_table, _) = _to_sorted_table(
        actual
    ), _to_sorted_table(expected)
    assert actual_table.num_rows == expected_table.num_rows
    for name in actual_table.column_names:
        if name in double_cols:
            assert (
                actual_table[name].is_null().equals(expected_table[name].is_null())
            ), name
            np.testing.assert_allclose(
                actual_table[name],
                expected_table[name],
                rtol=1e-9,
                atol=1e-8,
                err_msg=name,
            )
        elif not actual_table[name].equals(expected_table[name]):
            pairs = zip(actual_table.to_pylist(), expected_table.to_pylist())
            actual_row, expected_row = next(
                pair for pair in pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(
                f"{name} differs:\n{actual_row}\ninstead of\n{expected_row}"
            )


def assert_matches_sql(df, sql, data_dir):
    """Assert that ``df`` matches the SQL result's schema and rows, with a tolerance for doubles."""
    conn = connect_duckdb(data_dir)
    _assert_relations_equal(conn, df.toArrow(), conn.sql(sql).to_arrow_table())


def assert_same_rows(actual, expected):
    """Assert that schemas and rows match, ignoring row order and with a tolerance for doubles."""
    _assert_relations_equal(connect_duckdb(), actual.toArrow(), expected.toArrow())


def values(df, *columns):
    """Collect ``columns`` (default: all) as sorted tuples, or as scalars if only one is given."""
    rows = [tuple(row) for row in df.select(*columns or df.columns).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [value for (value,) in rows] if len(columns) == 1 else rows


def get_physical_plan(df):
    """Return the physical plan as text. Once ``df`` is collected, this is the final AQE plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def list_staging_dirs(spark):
    """Return the staging directories currently in the checkpoint directory."""
    return set(
        Path(get_checkpoint_dir(spark).removeprefix("file:")).glob("tillweek-stage-*")
    )


@contextmanager
def made_unreadable(folders):
    """Temporarily corrupt the Parquet files in ``folders`` to verify that none of them is read."""
    files = (file for folder in folders for file in Path(folder).glob("*.parquet"))
    contents = {file: file.read_bytes() for file in files}
    assert contents
    for file in contents:
        file.write_bytes(b"made-up damage")
    try:
        yield
    finally:
        for file, content in contents.items():
            file.write_bytes(content)
