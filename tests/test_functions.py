"""Edge-case tests for column expressions."""

import random
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException

from tests.builders import parse_date, money
from tests.support import settings
from tillweek.config import CATEGORY_RULES, ReportingRules, WeekWindow
from tillweek.functions import amounts, fiscal, text

# Synthetic strings that are not valid decimals, although a plain cast accepts some of them.
INVALID_NUMBERS = [
    "",
    " ",
    "n/a",
    "1,5",
    "(3.1)",
    "NaN",
    "Infinity",
    "1d",
    "0x1p3",
    "\t1",
    "1\n",
    "١",
]


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates an expression on columns passed as lists, in row order."""

    def evaluate_expression(expression, **columns):
        rows = spark.createDataFrame(pa.table(columns)).select(expression).collect()
        return [value for (value,) in rows]

    return evaluate_expression


def divide_to_cents(numerator, divisor):
    with localcontext(prec=80):
        return (numerator / divisor).quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_padding_truncates_account_numbers_but_not_other_keys(evaluate):
    keys = ["42", "", "123456789012", None]
    accounts = evaluate(text.normalize_account_number("k"), k=keys)
    assert accounts == ["0000000042", "0" * 10, "1234567890", None]
    assert evaluate(text.zero_pad("k", 4), k=keys) == [
        "0042",
        "0000",
        "123456789012",
        None,
    ]


def test_trim_to_null_trims_only_spaces(evaluate):
    assert evaluate(text.trim_to_null("t"), t=[" a ", "  ", "\t", None]) == [
        "a",
        None,
        "\t",
        None,
    ]


def test_exclusion_ignores_case_but_not_spaces(evaluate):
    allowed = evaluate(text.is_none_of("t", ["Club"]), t=["cLUB", "club ", None])
    assert allowed == [False, True, False]


def test_name_prefixes_are_case_sensitive(evaluate):
    names = evaluate(
        text.canonical_name("n", ["Q&V"]), n=["Q&V East", "q&v east", "zélune", None]
    )
    assert names == ["Q&V", "Q&V EAST", "ZÉLUNE", None]


def test_surrogate_key_avoids_concatenation_collisions(evaluate):
    rows = [
        ("ab", "c"),
        ("a", "bc"),
        ("abc", ""),
        ("abc", None),
        ("abc", "-"),
        (None, None),
    ]
    first, second = zip(*rows)
    assert len(
        set(evaluate(text.surrogate_key("a", "b"), a=first, b=second)) - {None}
    ) == len(rows)


def test_commercial_category_applies_rules_and_defaults_to_null(evaluate):
    cases = {
        ("RTEC", "K1"): "CEREAL",
        ("RTEC", "N&I"): None,
        ("BEVERAGES", "ORVELLE"): None,
        ("MEAT SNACK ALTERNATIVES", "K1"): None,
        ("MEAT SNACK ALTERNATIVES", "N&I"): "NATURAL & INSURGENT",
        ("bars", "K1"): None,
        ("BARS", None): None,
    }
    categories, business_units = zip(*cases)
    label = text.commercial_category("c", "u", CATEGORY_RULES)
    assert evaluate(label, c=categories, u=business_units) == list(cases.values())


def test_year_and_week_substrings_overlap_for_short_week_keys(evaluate):
    weeks = ["2024007", "202407", "7", None]
    assert evaluate(fiscal.week_year("w"), w=weeks) == ["2024", "2024", "7", None]
    assert evaluate(fiscal.week_number("w"), w=weeks) == ["007", "407", "7", None]


def test_week_window_bounds_are_inclusive(evaluate):
    in_window = fiscal.in_week_window(
        "d", parse_date("2024-06-30"), WeekWindow(oldest=2, newest=1)
    )
    dates = [parse_date(f"2024-06-{day}") for day in (15, 16, 23, 24)]
    assert evaluate(in_window, d=dates) == [False, True, True, False]


def test_utc_date_ignores_session_time_zone(spark, evaluate):
    timestamps = [
        datetime(2024, 3, 1, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 5, tzinfo=UTC),
    ]
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Honolulu"}):
        assert evaluate(fiscal.utc_date("t"), t=timestamps) == [
            parse_date("2024-03-01"),
            parse_date("1969-12-31"),
        ]


def test_parses_numeric_strings(evaluate):
    cases = {
        " 2.5 ": 2.5,
        "-1E+2": -100,
        "+.5": 0.5,
        "3.": 3,
        "16777217": 16777217,
        None: None,
    }
    assert evaluate(amounts.parse_number("t"), t=list(cases)) == list(cases.values())
    assert set(evaluate(amounts.try_parse_number("t"), t=INVALID_NUMBERS)) == {None}


def test_amounts_round_half_up_and_default_to_zero(evaluate):
    parsed = evaluate(
        amounts.amount_or_zero("t"),
        t=["1.005", "-1.005", "4e-3", None, *INVALID_NUMBERS],
    )
    assert parsed[:2] == [money("1.01"), money("-1.01")]
    assert set(parsed[2:]) == {0}


def test_strict_parsing_raises_with_ansi_mode_disabled(spark, evaluate):
    with settings(spark, {"spark.sql.ansi.enabled": "false"}):
        with pytest.raises(SparkRuntimeException, match="found 'n/a'"):
            evaluate(amounts.parse_number("t"), t=["n/a"])


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_sum_amounts_is_exact_at_all_magnitudes(spark, ansi):
    rng = random.Random(8)
    max_amount = Decimal("9999999999999999.99")
    groups = {
        "around a million": [
            "999999.99",
            "1000000",
            "1000000.01",
            "-999999.99",
            "-1000000",
            None,
        ],
        "beyond a machine integer": [max_amount] * 50,
        "cancelling": [max_amount, -max_amount, "-0.01"],
        "every size": [Decimal(rng.randint(-(10**n), 10**n)) / 100 for n in range(18)],
        "only large": ["-2500000.50"],
    }
    rows = [(name, money(value)) for name, group in groups.items() for value in group]
    df = spark.createDataFrame(
        [*rows, ("nothing", None)], "name string, value decimal(18,2)"
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        sums = dict(df.groupBy("name").agg(amounts.sum_amounts("value")).collect())
    assert sums.pop("nothing") is None
    assert sums == {
        name: sum(map(money, filter(None, group))) for name, group in groups.items()
    }


def test_safe_divide_returns_null_unless_divisor_is_positive(evaluate):
    assert (
        evaluate(amounts.safe_divide("n", "d"), n=[1] * 4, d=[4, 0, -4, None])
        == [0.25] + [None] * 3
    )


def test_unit_prices_match_exact_arithmetic(evaluate):
    rng = random.Random(1)
    cases = [
        (Decimal(rng.randrange(1, 9999)) / 100, rng.randrange(1, 9)) for _ in range(500)
    ]
    cases += [(Decimal("9999999999999999.99"), 2), (Decimal("0.01"), 2**63 - 1)]
    sale_values, quantities = zip(*cases)
    price = amounts.from_cents(amounts.unit_price_cents("v", "q"))
    assert evaluate(price, v=sale_values, q=quantities) == [
        divide_to_cents(*case) for case in cases
    ]


def test_prorating_matches_exact_arithmetic(evaluate):
    rng = random.Random(2)
    limits = [(-500, 500), (-8, 8), (1, 9)]
    cases = [
        [Decimal(rng.randint(*limit)) / 100 for limit in limits] for _ in range(500)
    ]
    just_under_half_a_cent = [
        Decimal("0.01"),
        Decimal("4999999999.99"),
        Decimal("10000000000.00"),
    ]
    int64_overflow = [
        Decimal("9999999999999999.99"),
        Decimal("1000.00"),
        Decimal("0.07"),
    ]
    cases += [just_under_half_a_cent, int64_overflow]
    spend, weights, total_weights = zip(*cases)
    prorated = evaluate(
        amounts.prorate("a", "p", "w"), a=spend, p=weights, w=total_weights
    )
    assert prorated == [divide_to_cents(a * p, w) for a, p, w in cases]


def test_rules_from_parsed_json():
    rules = ReportingRules.from_mapping(
        {
            "required_feeds": ["x"],
            "current_window": {"oldest": 4, "newest": 0},
            "category_rules": [{"label": "L", "units": ["U"], "categories": ["C"]}],
        }
    )
    assert (rules.required_feeds, rules.current_window) == (("x",), WeekWindow(4, 0))
    assert rules.category_rules == (("L", ("U",), ("C",)),)
    assert rules.inactive_marker == "INACTIVE"


@pytest.mark.parametrize(
    "wrong",
    [
        {"required_feeds": []},
        {"required_feeds": "feed_a"},
        {"current_window": {"oldest": 0, "newest": 4}},
        {"requiered_feeds": ["feed_a"]},
    ],
)
def test_invalid_rules_are_rejected(wrong):
    with pytest.raises(ValueError):
        ReportingRules.from_mapping(wrong)
