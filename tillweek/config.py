"""Business rule configuration for the weekly summary."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any, NamedTuple

POUNDS_PER_KILOGRAM = "2.20462"

# Placeholder for a label that is unknown or not applicable.
NOT_APPLICABLE = "NA"

# The ytd_ytg_cd value for ledger postings in completed periods.
ELAPSED = "YTD"


class LedgerMeasure(NamedTuple):
    """Maps a ledger measure to its actual and year-ago summary columns."""

    name: str
    actual: str
    year_ago: str


# Ledger measures aggregated in the summary.
LEDGER_MEASURES = (
    LedgerMeasure("NET SALES", "actl_nsv", "yr_ago_actl_nsv"),
    LedgerMeasure("GROSS SALES", "actl_gsv", "yr_ago_actl_gsv"),
    LedgerMeasure("KILOS", "actl_net_kg_val", "yr_ago_actl_net_kg_val"),
    LedgerMeasure(
        "GROSS PROFIT 2", "actl_gross_prft_val", "yr_ago_actl_gross_prft_val"
    ),
    LedgerMeasure("TRADE", "actl_trade_val", "yr_ago_trade_val"),
)


class CategoryRule(NamedTuple):
    """Assigns ``label`` to postings with a unit in ``units`` and a category in ``categories``."""

    label: str
    units: tuple[str, ...]
    categories: tuple[str, ...]


class WeekWindow(NamedTuple):
    """An inclusive date range from ``oldest`` to ``newest`` weeks before the cutoff."""

    oldest: int
    newest: int


# Business units included in reporting.
CORE_UNITS = ("K1",)
NATURAL_UNITS = ("ORVELLE", "N&I", "INSURGENT BRANDS")

# Commercial category by business unit and ledger category.
CATEGORY_RULES = (
    CategoryRule(
        "CEREAL",
        CORE_UNITS,
        (
            "CEREAL",
            "CEREAL ALTERNATIVES",
            "COLD CEREAL",
            "HOT CEREAL",
            "OTHER CONVENIENCE",
            "RTEC",
        ),
    ),
    CategoryRule("COOKIES & OTHER", CORE_UNITS, ("COOKIES", "INGREDIENTS")),
    CategoryRule(
        "FROZEN BREAKFAST",
        CORE_UNITS,
        ("FROZEN BREAKFAST", "HANDHELD", "SYRUP CARRIERS"),
    ),
    CategoryRule(
        "NATURAL & INSURGENT",
        NATURAL_UNITS,
        (
            "BARS",
            "CEREAL",
            "CEREAL ALTERNATIVES",
            "COLD CEREAL",
            "COOKIES",
            "CRACKERS",
            "DRINKABLE BREAKFAST",
            "FROZEN BREAKFAST",
            "FROZEN MEALS",
            "FRUIT SNACKS",
            "H&W BEVERAGES",
            "HANDHELD",
            "HOT CEREAL",
            "INGREDIENTS",
            "MEAT SNACK ALTERNATIVES",
            "OTHER CONVENIENCE",
            "PLANT PROTEIN ADJACENCY",
            "SALTY SNACKS",
            "SYRUP CARRIERS",
            "TOASTER PASTRIES",
            "VEGGIE",
        ),
    ),
    CategoryRule(
        "PWS",
        CORE_UNITS,
        (
            "BARS",
            "BEVERAGES",
            "DRINKABLE BREAKFAST",
            "FRUIT SNACKS",
            "H&W BEVERAGES",
            "TOASTER PASTRIES",
        ),
    ),
    CategoryRule("SALTY SNACKING", CORE_UNITS, ("CRACKERS", "SALTY SNACKS")),
    CategoryRule(
        "VEGGIE", CORE_UNITS, ("FROZEN MEALS", "PLANT PROTEIN ADJACENCY", "VEGGIE")
    ),
)


@dataclass(frozen=True)
class ReportingRules:
    """Filtering and labeling rules for the summary.

    Attributes:
        business_units: Ledger business units to include, matched exactly.
        category_rules: Commercial category rules for ledger postings; the first match wins.
        excluded_channels: Sales channels whose stores are excluded (case-insensitive).
        merged_name_prefixes: Ledger account names with one of these prefixes are normalized to it.
        inactive_marker: Accounts and stores whose names contain this substring are excluded.
        routed_retailers: Retailers mapped to an account by name instead of by store.
        required_feeds: Feed name substrings. The cutoff is the latest date all have reached.
        unfinished_category: The commercial category of products that are not set up yet.
        current_window: The range of sale dates reported as current.
        year_ago_window: The range of sale dates compared with the same week of the next year.
    """

    business_units: tuple[str, ...] = CORE_UNITS + NATURAL_UNITS
    category_rules: tuple[CategoryRule, ...] = CATEGORY_RULES
    excluded_channels: tuple[str, ...] = (
        "CANADA L3",
        "REMARKETING",
        "PUREPLAY E-COMMERCE",
        "SPECIALTY",
    )
    merged_name_prefixes: tuple[str, ...] = ("Q&V",)
    inactive_marker: str = "INACTIVE"
    routed_retailers: tuple[str, ...] = ("Q&V", "PENNY LANTERN", "TORVEK CLUB")
    required_feeds: tuple[str, ...] = ("feed_a", "feed_b")
    unfinished_category: str = "WIP"
    current_window: WeekWindow = WeekWindow(oldest=59, newest=0)
    year_ago_window: WeekWindow = WeekWindow(oldest=115, newest=52)

    def __post_init__(self) -> None:
        if not self.required_feeds:
            raise ValueError("At least one required feed is needed to find a cut-off")
        for window in (self.current_window, self.year_ago_window):
            if not window.oldest >= window.newest >= 0:
                raise ValueError(f"{window} must run from an older to a newer week")

    @property
    def history_weeks(self) -> int:
        """The maximum lookback from the cutoff, in weeks."""
        return max(self.current_window.oldest, self.year_ago_window.oldest)

    @classmethod
    def from_mapping(cls, settings: Mapping[str, Any]) -> ReportingRules:
        """Build rules from parsed JSON, using defaults for omitted settings."""
        defaults, overrides = vars(cls()), {}
        for name, value in settings.items():
            if name not in defaults:
                raise ValueError(
                    f"Unknown rule {name!r}; expected one of {', '.join(defaults)}"
                )
            if isinstance(defaults[name], WeekWindow):
                overrides[name] = WeekWindow(**value)
            elif isinstance(defaults[name], str):
                overrides[name] = value
            elif not isinstance(value, list):
                raise ValueError(f"The rule {name!r} must be a list")
            elif name == "category_rules":
                overrides[name] = tuple(
                    CategoryRule(
                        rule["label"], tuple(rule["units"]), tuple(rule["categories"])
                    )
                    for rule in value
                )
            else:
                overrides[name] = tuple(value)
        return cls(**overrides)


DEFAULT_RULES = ReportingRules()
