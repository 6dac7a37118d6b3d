"""Small synthetic input tables covering the edge cases that the schemas allow.

Includes nulls in every nullable column, duplicates, a hot key with a third of the sales, blank and
mixed-case labels, negative amounts, rounding midpoints, ties, conflicting master rows and cycles.
"""

import random
from datetime import UTC, date, datetime, time, timedelta

from tests.builders import (
    fiscal_calendar,
    money,
    make_posting,
    product,
    make_sale,
    make_store,
)
from tillweek.sources.schemas import SALE_COLUMNS

_STORES = [f"{number:010d}" for number in range(1, 10)] + ["7", ""]
_ACCOUNTS = ["0000000042", "0000000043", "0000000044", "1234567890", "42", ""]
_BARCODES = ["G1", "G2", "G3", "G4", "G5", "G6", "é", "\U0001f34e", "Ａ", ""]
_RETAILERS = [
    "ACME",
    "ACME",
    "ACME",
    "Zélune ",
    "Zélune ",
    "acme",
    "Q&V",
    "TORVEK CLUB",
    " ",
]
_FEEDS = ["pos_feed_a", "pos_feed_b", "POS_FEED_B", "club_feed_a_v2", "posXfeedXa"]
_NAMES = [
    "Q&V",
    "Q&V East",
    "q&v west",
    "TORVEK CLUB",
    'Año, "1"\r\n\\',
    " NA ",
    "",
    "inActive",
]
_MEASURES = ["NET SALES", "GROSS SALES", "KILOS", "GROSS PROFIT 2", "TRADE"]
_VALID_NUMBERS = [
    "10",
    "0.005",
    "-0.005",
    " 2.50 ",
    "1.5E+2",
    "-7e-1",
    "+.5",
    "3.",
    "0",
    "100.01",
    "-33",
]
_INVALID_NUMBERS = [
    "n/a",
    "",
    " ",
    "12,50",
    "(3.10)",
    "NaN",
    "Infinity",
    "1d",
    "\t1",
    "1\n",
    ".",
    "1e",
]
_NON_NULLABLE_COLUMNS = {"load_ts", "issued_ts", "restate_id", "change_id"}


def generate_edge_case_tables(seed=7):
    """Return the rows of every input, keyed by table name. Deterministic for a given seed."""
    rng = random.Random(seed)
    pos = _generate_sales(rng)
    tables = {
        "pos": pos,
        "ledger": [_generate_posting(rng) for _ in range(3000)],
        "accounts": [
            _store(rng, store_number) for store_number in _STORES[1:] + _STORES[2:8]
        ],
        "products": [
            _generate_product(rng, barcode)
            for barcode in _BARCODES[1:] + _BARCODES[1:4]
        ],
    }
    tables = {
        name: rows + rng.sample(rows, len(rows) // 12) for name, rows in tables.items()
    }
    tables["pos_restatements"] = [
        _generate_restatement(rng, i, pos[:60]) for i in range(200)
    ]
    tables["account_changes"] = [_generate_store_change(rng, i) for i in range(120)]
    tables_with_nulls = {
        name: [_inject_nulls(rng, row) for row in rows] for name, rows in tables.items()
    }
    feed_rows = (
        rng.sample(tables_with_nulls["pos"], 150)
        + pos[:30]
        + [make_sale("2024-07-10", qty="1.5")]
    )
    lines = [_make_feed_line(i, row) for i, row in enumerate(feed_rows)] + [
        {"line_id": -1}
    ]
    return tables_with_nulls | {
        "pos_feed_lines": lines,
        "calendar": fiscal_calendar(2020, 2024),
    }


def _make_feed_line(line_id, row):
    fields = ("" if row.get(name) is None else str(row[name]) for name in SALE_COLUMNS)
    return {
        "line_id": line_id,
        "file_nm": "a.txt",
        "line_nbr": line_id,
        "line_txt": "|".join(fields),
    }


def _inject_nulls(rng, row):
    return {
        k: v
        for k, v in row.items()
        if k in _NON_NULLABLE_COLUMNS or rng.random() > 0.025
    }


def _generate_sales(rng):
    rows = []
    for store_number in _STORES:
        retailer = rng.choice(_RETAILERS)
        feed = rng.choice(_FEEDS)
        for barcode in rng.sample(_BARCODES, 5):
            dimensions = {
                "src_nm": feed,
                "retlr_nm": retailer,
                "sold_to_nbr": store_number,
                "gtin": barcode,
            }
            start_date = rng.choice(
                [date(2020, 12, 1), date(2022, 4, 1), date(2023, 9, 1)]
            )
            rows += _generate_sales_series(rng, dimensions, start_date)
    hot_key_sale = make_sale("2024-06-18", sold_to_nbr=_STORES[2], gtin="G2")
    for _ in range(len(rows) // 2):
        load_ts = datetime(2024, 6, 30, 23, tzinfo=UTC) + timedelta(
            hours=rng.randrange(4)
        )
        rows.append(
            hot_key_sale
            | {"sale_val": money(rng.choice([1, 2, 9])), "load_ts": load_ts}
        )
    rows += [make_sale("2019-06-30"), make_sale("2026-01-05", src_nm="other")]
    rng.shuffle(rows)
    return rows


def _generate_sales_series(rng, dimensions, sale_date):
    while sale_date < date(2024, 9, 10):
        qty = rng.choice([2, 2, 4, 4, 6, 8, 20, 1, 0, -1])
        value = (
            money(rng.choice(["2.00", "2.00", "2.00", "1.80", "1.81", "0.49", "8.01"]))
            * qty
        )
        base_load_ts = datetime.combine(sale_date, time(rng.choice([0, 23])), UTC)
        row = make_sale(
            sale_date,
            value + money("0.01") * rng.randrange(2),
            qty,
            qty / 4,
            **dimensions,
        )
        row["load_ts"] = base_load_ts + timedelta(
            days=rng.choice([1, 1, 2, 7, 8, 90, 0, -1])
        )
        anomalies = [
            {"gtin_type_cd": "CASE"},
            {"src_nm": rng.choice(_FEEDS)},
            {"fisc_yr_wk": row["fisc_yr_wk"][:4] + row["fisc_yr_wk"][5:]},
            {"fisc_yr_wk": "2023053"},
            {"sale_val": -row["sale_val"]},
            {"gtin": f" {'9' * 15} "},
        ]
        yield row
        if rng.random() < 0.2:
            yield row | rng.choice(anomalies)
        sale_date += timedelta(days=rng.choice([7] * 16 + [1, 3, 14, 28, 29]))


def _generate_posting(rng):
    measure = rng.choice([*_MEASURES, "UNITS", "net sales"])
    business_unit = rng.choice(
        ["K1", "K1", "ORVELLE", "N&I", "INSURGENT BRANDS", "k1", "OTHER"]
    )
    is_in_scope = measure in _MEASURES and business_unit not in ("k1", "OTHER")
    amounts = rng.choices(
        _VALID_NUMBERS if is_in_scope else _VALID_NUMBERS + _INVALID_NUMBERS, k=2
    )
    row = make_posting(
        *amounts, rng.randrange(1, 10), meas_nm=measure, dp_bu_cd=business_unit
    )
    return row | {
        "plan_to_nbr": rng.choice([*_ACCOUNTS, "043", "123456789012", "99"]),
        "fisc_yr": rng.choice([2021, 2023, 2024, 2024]),
        "fisc_qtr": rng.choice([row["fisc_qtr"]] * 9 + [1]),
        "catg_nm": rng.choice(["CRACKERS", "RTEC", "MEAT SNACK ALTERNATIVES", "bars"]),
        "val_curr_cd": rng.choice(["USD", "USD", "CAD"]),
        "ytd_ytg_cd": rng.choice(["YTD"] * 6 + ["YTG", "ytd"]),
    }


def _store(rng, store_number):
    return make_store(
        store_number,
        rng.choice(_ACCOUNTS),
        sold_to_nm=rng.choice(_NAMES),
        plan_to_nm=rng.choice(_NAMES),
        tdlinx_nbr=rng.choice(
            ["T1", " T1\t", "t1", "T2", "T3", "T4", "T5", "\t", "  ", ""]
        ),
        hier_d_sales_mgmt_a_nm=rng.choice(
            ["Grocery"] * 5 + ["Specialty ", "canada l3"]
        ),
    )


def _generate_product(rng, barcode):
    return product(
        barcode,
        rng.choice(["crackers", "Crackers", "bars", "Épices"]),
        comrcl_catg_cd=rng.choice(["pws", "Salty Snacking", "WIP ", "Wip"]),
        repl_gtin=rng.choice([*_BARCODES, "unknown", None, None, None]),
    )


def _generate_restatement(rng, restate_id, sales):
    return rng.choice(sales) | {
        "restate_id": restate_id,
        "op_cd": rng.choice("UUUDDuX"),
        "gtin_type_cd": rng.choice(["EACH", "EACH", "CASE"]),
        "sale_val": money(restate_id),
        "issued_ts": datetime(2024, 9, 13 + rng.randrange(3), tzinfo=UTC),
    }


def _generate_store_change(rng, change_id):
    return _store(rng, rng.choice([*_STORES[:6], "new"])) | {
        "change_id": change_id,
        "op_cd": rng.choice("UUUUDDuX"),
        "plan_to_nbr": rng.choice([*_ACCOUNTS[:2], None]),
        "eff_dt": date(2023, 1, 6) + timedelta(weeks=4 * rng.randrange(14)),
        "load_ts": datetime(2024, rng.randrange(1, 9), 1, tzinfo=UTC),
    }
