"""Builders for synthetic input rows. All have defaults, so tests set only the relevant fields."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillweek.sources.inputs import input_path
from tillweek.sources.schemas import INPUT_SCHEMAS


def parse_date(value):
    """Parse an ISO date string. Dates and None are returned unchanged."""
    return date.fromisoformat(value) if isinstance(value, str) else value


def money(value):
    """Convert a number or string to an exact Decimal. None is returned unchanged."""
    return None if value is None else Decimal(str(value))


def week_key(day):
    """Return the ``YYYYWWW`` key of the ``fiscal_calendar`` week containing the given date."""
    year, week, _ = day.isocalendar()
    return f"{year}{week:03d}"


def week_end(number):
    """Return the end date of a week in 2024. Out-of-range numbers roll over into adjacent years."""
    return date(2023, 12, 31) + timedelta(weeks=number)


def fiscal_calendar(first_year=2020, last_year=2025):
    """Build a 4-4-5 fiscal calendar from ISO weeks. 2020 has 53 weeks."""
    weeks = []
    end_date = date.fromisocalendar(first_year, 1, 7)
    while end_date.isocalendar().year <= last_year:
        year, week, _ = end_date.isocalendar()
        quarter = min((week - 1) // 13, 3)
        period = quarter * 3 + min((week - 1 - quarter * 13) // 4, 2) + 1
        weeks.append(
            {
                "fisc_yr_wk": week_key(end_date),
                "fisc_yr_pd": year * 1000 + period,
                "fisc_wk_end_dt": end_date,
            }
        )
        end_date += timedelta(weeks=1)
    return weeks


def make_sale(sale_date="2024-06-30", value=10, qty=1, volume_lb=1, **others):
    """Build a POS row with the fiscal week derived from its date."""
    return {
        "src_nm": "pos_feed_a",
        "fisc_dt": parse_date(sale_date),
        "fisc_yr_wk": sale_date and week_key(parse_date(sale_date)),
        "retlr_nm": "ACME",
        "sold_to_nbr": "ST1",
        "gtin": "G1",
        "gtin_type_cd": "EACH",
        "sale_val": money(value),
        "sale_qty": qty,
        "sale_vol_lb_val": money(volume_lb),
        "load_ts": datetime(2024, 9, 1, tzinfo=UTC),
    } | others


def make_posting(actual="1", year_ago="1", period=5, **others):
    """Build a 2024 year-to-date net sales posting with the quarter derived from its period."""
    return {
        "plan_to_nbr": "42",
        "fisc_yr": 2024,
        "fisc_qtr": (period + 2) // 3,
        "fisc_pd": period,
        "catg_nm": "CRACKERS",
        "dp_bu_cd": "K1",
        "val_curr_cd": "USD",
        "ytd_ytg_cd": "YTD",
        "meas_nm": "NET SALES",
        "src_nm": "ledger",
        "actl_meas_val": actual,
        "actl_yr_ago_meas_val": year_ago,
    } | others


def make_store(number="ST1", account="0000000042", **others):
    """Build a store master row for an eligible, active store."""
    return {
        "sold_to_nbr": number,
        "sold_to_nm": "Store One",
        "plan_to_nbr": account,
        "plan_to_nm": "Acme Foods",
        "tdlinx_nbr": f"T-{number}",
        "hier_d_sales_mgmt_a_nm": "Grocery",
    } | others


def product(barcode="G1", category="crackers", **others):
    """Build a product master row for a finished product."""
    return {
        "gtin": barcode,
        "catg_nm": category,
        "dp_bu_cd": "k1",
        "comrcl_catg_cd": "salty snacking",
    } | others


def _make_arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[table_name]))


def make_df(spark, table_name, rows):
    """Create a DataFrame with the input schema of ``table_name``. Missing fields are null."""
    return spark.createDataFrame(_make_arrow_table(table_name, rows))


def make_dfs(spark, **tables):
    """Create one DataFrame per keyword argument, in argument order."""
    return [make_df(spark, table_name, rows) for table_name, rows in tables.items()]


def append_parquet_files(data_dir, **tables):
    """Append one Parquet file to each named input table in ``data_dir`` and return that path."""
    for table_name, rows in tables.items():
        table_dir = Path(input_path(data_dir, table_name))
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _make_arrow_table(table_name, rows), table_dir / f"{uuid4().hex}.parquet"
        )
    return str(data_dir)
