"""Report tests on small synthetic inputs, with expected results calculated by hand, not by SQL."""

from datetime import UTC, datetime

import pytest

from tests.builders import (
    append_parquet_files,
    parse_date,
    fiscal_calendar,
    money,
    make_posting,
    product,
    make_sale,
    make_store,
    week_end,
)
from tests.support import values
from tillweek.plans import assortment, finance, ingest, master, pricing, sales


@pytest.fixture
def rows_of(spark, tmp_path):
    """Return a helper that runs a report on the given tables plus the calendar and collects it."""

    def run_report(report, **tables):
        return values(
            report(
                spark,
                append_parquet_files(tmp_path, calendar=fiscal_calendar(), **tables),
            )
        )

    return run_report


def make_store_change(change_id, effective_date, account, operation="U", **overrides):
    return make_store(
        account=account,
        change_id=change_id,
        op_cd=operation,
        eff_dt=parse_date(effective_date),
        **overrides,
    )


def test_price_volume_mix(rows_of):
    year_ago, current = "2023-01-29", "2024-01-28"
    pos = [
        *[make_sale(year_ago, 10, 10), make_sale(current, 24, 20)],
        *[
            make_sale(year_ago, "0.05", 2, gtin="G2"),
            make_sale(current, 1, 1, gtin="G2"),
        ],  # 2.5 cents round up
        *[make_sale(year_ago, 7, gtin="lost"), make_sale(current, 4, gtin="new")],
        *[
            make_sale(current, 9, gtin=None),
            make_sale(current, -3, -1),
            make_sale("2024-01-29", 99),
        ],  # excluded
        *[
            make_sale(year_ago, 2, retlr_nm="B"),
            make_sale(current, 3, retlr_nm="B", gtin="G2"),
        ],
    ]
    # Current units cost 20.03 at year-ago prices, and 10.05 * 21 / 12 = 17.59 at the year-ago average.
    assert rows_of(pricing.price_volume_mix, pos=pos) == [
        ("ACME", 2024001, *map(money, [29, "17.05", "4.97", "7.54", "2.44", 4, -7])),
        ("B", 2024001, 3, 2, 0, 0, 0, 3, -2),
    ]


def test_trade_spend_is_allocated_to_the_cent(rows_of):
    spends = [("1.00", 1), (None, 1), ("n/a", 1), ("-0.01", 2), ("0.005", 3)]
    ledger = [
        make_posting(amount, period=period, meas_nm="TRADE")
        for amount, period in spends
    ]
    pos = [
        make_sale(week_end(4), sold_to_nbr=store_id)
        for store_id in ("ST1", "ST2", "ST3")
    ]
    pos += [make_sale(week_end(5), sold_to_nbr=store_id) for store_id in ("ST1", "ST2")]
    pos += [
        make_sale(week_end(4), -5),
        make_sale(week_end(9), None),
        make_sale(week_end(9), sold_to_nbr=None),
    ]
    accounts = [
        make_store("ST1"),
        make_store("ST1", "0000000099"),
        make_store("ST2"),
        make_store("ST3"),
    ]
    actual = rows_of(
        finance.trade_spend_allocation, ledger=ledger, pos=pos, accounts=accounts
    )
    assert [row[1:] for row in actual] == [
        (2024001, "ST1", 10, money("0.33")),
        (2024001, "ST2", 10, money("0.34")),
        (2024001, "ST3", 10, money("0.33")),
        (2024002, "ST1", 10, money("-0.01")),
        (2024002, "ST2", 10, 0),
        (2024003, None, 0, money("0.01")),
    ]


def test_price_index_chains_across_period_without_sales(rows_of):
    pos = [
        *[make_sale(week_end(4), 3, 3), make_sale(week_end(4), 1, 1, gtin="G2")],
        *[make_sale(week_end(9), 3, 1), make_sale(week_end(9), 3, 3, gtin="G2")],
        *[
            make_sale(week_end(14), 50, gtin="G3"),
            make_sale(week_end(14), 0),
            make_sale(week_end(14), gtin=None),
        ],
    ]
    products = [product(gtin) for gtin in ("G1", "G1", "G2", "G3")]
    # The prior basket's cost rises from 4 to 10 (Laspeyres), the current one's from 4 to 6 (Paasche).
    fisher_link = (10 / 4 * 6 / 4) ** 0.5
    assert rows_of(pricing.category_price_index, pos=pos, products=products) == [
        ("CRACKERS", 2024001, 0, 1, 100),
        (
            "CRACKERS",
            2024003,
            2,
            pytest.approx(fisher_link),
            pytest.approx(100 * fisher_link),
        ),
        ("CRACKERS", 2024004, 0, 1, pytest.approx(100 * fisher_link)),
    ]


def test_retailer_price_levels_with_one_shared_item(rows_of):
    prices = {"A": 1, "B": 1, "C": 2, None: 50}
    pos = [
        make_sale(week_end(4), price, retlr_nm=name) for name, price in prices.items()
    ]
    pos += [make_sale(week_end(4), 9, 0, retlr_nm="A")]
    # The price levels are in the ratio 1:1:2, with a sales-weighted mean of 6 / 4.
    assert rows_of(pricing.retailer_price_levels, pos=pos) == [
        ("A", 1, 1, pytest.approx(2 / 3)),
        ("B", 1, 1, pytest.approx(2 / 3)),
        ("C", 2, 1, pytest.approx(4 / 3)),
    ]


def test_store_with_missing_week_is_not_comparable(rows_of):
    pos = [make_sale(week_end(week - 52), 10) for week in (1, 2, 3, 4)]
    pos += [
        make_sale(week_end(week), value)
        for week, value in enumerate([20, 20, 20, None], 1)
    ]
    pos += [
        make_sale(week_end(week), 1, sold_to_nbr="ST2")
        for week in (-51, -50, -49, -49, 1, 2, 3, 4)
    ]
    assert rows_of(sales.same_store_growth, pos=pos) == [
        ("ACME", 2023001, 2, 0, 44, 0, 0, None),
        ("ACME", 2024001, 2, 1, 64, 60, 40, 1.5),
    ]


CHANGES = [
    make_store_change(2, "2024-01-10", "B"),
    make_store_change(1, "2024-01-10", "loses the tie"),
    make_store_change(3, "2024-01-12", "B"),
    make_store_change(4, "2024-01-15", None, "D"),
    make_store_change(5, "2024-01-20", None),
    make_store_change(6, "2024-01-22", None),
    make_store_change(7, None, "undated"),
    make_store_change(8, "2024-01-11", "unknown code", "u"),
]


def test_account_history_has_gap_after_delete_and_skips_noop_updates(rows_of):
    assert rows_of(master.account_history, account_changes=CHANGES) == [
        ("ST1", 1, "B", "Grocery", parse_date("2024-01-10"), parse_date("2024-01-15")),
        ("ST1", 2, None, "Grocery", parse_date("2024-01-20"), None),
    ]


def test_sale_on_effective_date_is_attributed_to_new_account(rows_of):
    amounts = {9: 1, 10: 2, 14: None, 15: 4, 20: 8}
    pos = [make_sale(f"2024-01-{day:02d}", value) for day, value in amounts.items()]
    pos += [make_sale("2024-01-10", 16, sold_to_nbr=None)]
    tables = {
        "account_changes": CHANGES,
        "accounts": [make_store(account="Z"), make_store(account="A")],
    }
    assert rows_of(master.sales_by_account_as_was, pos=pos, **tables) == [
        (None, 2024001, 3, 2, 28),
        ("A", 2024001, 1, 0, 1),
        ("B", 2024001, 2, 2, 2),
    ]


def test_out_of_stock_gap_requires_three_units_per_week(rows_of):
    prior_quantities = {
        "G1": [3, 3, 3, 3],
        "slower": [3, 3, 3, 2],
        "patchy": [9, None, 9, 9],
    }
    pos = [
        make_sale(week_end(week), qty=qty, gtin=gtin)
        for gtin, quantities in prior_quantities.items()
        for week, qty in [*enumerate(quantities, -4), (3, 1)]
    ]
    pos += [
        *[make_sale(week_end(1), gtin="other")] * 2,
        make_sale(week_end(2), gtin=None),
    ]
    actual = rows_of(assortment.out_of_stock_gaps, pos=pos)
    assert actual == [("ST1", "G1", parse_date("2023-12-31"), 3, 1, 3, 3)]


def test_to_date_totals_respect_window_boundaries(rows_of):
    # The cutoff is 8 May. Its period starts on 29 April, and its quarter on 1 April.
    amounts = {"05-08": 1, "04-29": 2, "04-28": 4, "04-01": 8, "03-31": 16, "01-01": 32}
    pos = [
        make_sale(f"2024-{month_day}", value, src_nm="pos_feed_b")
        for month_day, value in amounts.items()
    ]
    pos += [
        make_sale("2024-05-09"),
        make_sale("2023-12-31"),
        make_sale("2023-05-11"),
        make_sale("2023-05-10", 64),
    ]
    pos += [make_sale("2023-01-02", None, retlr_nm=None, gtin=None)]
    assert rows_of(sales.pos_to_date_totals, pos=pos, products=[product()] * 2) == [
        ("PTD", "ACME", "CRACKERS", 3, 64, 2, 1),
        ("QTD", "ACME", "CRACKERS", 15, 64, 4, 1),
        ("YTD", None, "NA", 0, 0, 0, 1),
        ("YTD", "ACME", "CRACKERS", 63, 64, 6, 1),
    ]


def test_restatement_impact_with_tied_timestamps(rows_of):
    def make_restatement(restate_id, operation, gtin, value=None):
        issued_ts = datetime(2024, 9, 1, tzinfo=UTC)
        return make_sale(
            value=value,
            gtin=gtin,
            restate_id=restate_id,
            op_cd=operation,
            issued_ts=issued_ts,
        )

    restatements = [
        *[make_restatement(1, "D", "G1"), make_restatement(2, "U", "G1", 25)],
        *[
            make_restatement(3, "D", "G2"),
            make_restatement(4, "U", "G3"),
            make_restatement(5, "D", "G4"),
        ],
        make_restatement(6, "U", None, 99),
    ]
    pos = [
        make_sale(),
        make_sale(),
        make_sale(value=7, gtin="G2"),
        make_sale(gtin=None),
    ]
    actual = rows_of(ingest.restatement_impact, pos=pos, pos_restatements=restatements)
    assert actual == [("pos_feed_a", 2024006, 1, 1, 1, 1, 27, 25, -2)]


def test_finds_frequent_itemsets_of_any_size_at_minimum_support(rows_of):
    store_assortments = ["abcdefg"] + ["abcdefgh"] * 24 + ["z"] * 25
    pos = [
        make_sale(sold_to_nbr=str(n), gtin=item)
        for n, items in enumerate(store_assortments)
        for item in items
    ]
    actual = rows_of(assortment.frequent_assortments, pos=pos * 2)
    assert len(actual) == 2**7 - 7 - 1
    assert ("a,b,c,d,e,f,g", 7, 25, 0.5, 64) in actual
