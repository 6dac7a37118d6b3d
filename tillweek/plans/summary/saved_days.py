"""Daily totals of all point-of-sale loads to date, stored as state for the incremental summary.

Daily is the coarsest grain that still lets sales enter and leave the windows as the cut-off moves.
Totals are partitioned by week number, which is the same for a sale and its year-ago match, and a
load appends only to the weeks it has rows for. Load metadata is written in the same commit.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Collection
from dataclasses import asdict, dataclass, field
from datetime import date, timedelta
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillweek.config import ReportingRules
from tillweek.functions.amounts import measure_sums
from tillweek.functions.columns import not_null
from tillweek.functions.fiscal import date_literal, week_number
from tillweek.operators.grouping import aggregate_in_bounded_partitions
from tillweek.plans.summary.cutoff import FeedDates, common_cutoff, find_feed_dates
from tillweek.plans.summary.enrichment import is_attributed_by_store
from tillweek.plans.summary.outline import validate_years
from tillweek.sources.batches import (
    get_parts_to_compact,
    group_of,
    part_name,
    filter_parts_by_group,
)
from tillweek.sources.published import PublishedTable
from tillweek.sources.schemas import SALE_DIMENSIONS, SALE_MEASURES

logger = logging.getLogger(__name__)

# The reporting rules that the stored daily totals depend on.
_SCOPE_FIELDS = (
    "required_feeds",
    "routed_retailers",
    "current_window",
    "year_ago_window",
)


def week_group(week_col: str) -> Column:
    """Return the week number, or "other" if it is malformed, giving at most 61 groups."""
    number = week_number(week_col)
    return F.when(number.rlike(r"\A0[0-5]\d\z"), number).otherwise("other")


@dataclass
class _CommitMetadata:
    """Metadata stored with each commit. Dates are ISO strings.

    Attributes:
        loads: Maps each load name to its load ``number``, ``weeks``, ``feed_dates`` and
            ``saved_from``, the lower bound on its stored dates.
        dates: Maps each part to the sale dates it contains.
        replaced: Maps each week to the number of the last load that deleted rows from it.
        kept_from: Retention boundary. Earlier days are no longer needed and may have been dropped.
    """

    scope: dict[str, list]
    loads: dict[str, dict] = field(default_factory=dict)
    dates: dict[str, list[str]] = field(default_factory=dict)
    replaced: dict[str, int] = field(default_factory=dict)
    kept_from: str = date.min.isoformat()

    def feed_dates(self) -> FeedDates:
        entries = sorted(
            chain(*(load["feed_dates"].items() for load in self.loads.values()))
        )
        return {feed: date.fromisoformat(day) for feed, day in entries}

    def complete_from(self) -> str:
        """Return the earliest date from which the stored data is complete for every load."""
        return max(
            [self.kept_from, *(load["saved_from"] for load in self.loads.values())]
        )

    def expire(self, before: date) -> list[str]:
        """Drop dates earlier than ``before`` from the metadata and return fully expired parts."""
        self.kept_from = max(self.kept_from, before.isoformat())
        retained = {
            part: [d for d in days if d >= self.kept_from]
            for part, days in self.dates.items()
        }
        self.dates = {part: days for part, days in retained.items() if days}
        return [part for part, days in retained.items() if not days]

    def add_parts(
        self, load_number: int, new_dates: dict[str, set[str]], rewritten: set[str]
    ) -> None:
        """Register a load's parts, merging in the dates of the ``rewritten`` parts they replace."""
        dates = defaultdict(set, new_dates)
        for part in rewritten:
            dates[group_of(part)].update(self.dates.pop(part))
        self.dates |= {
            f"{week}.{load_number}": sorted(days) for week, days in dates.items()
        }


class DailyTotalsStore:
    """Stores daily totals tagged with their source ``load_nbr``. Loads are numbered from 1."""

    def __init__(self, spark: SparkSession, path: str, rules: ReportingRules) -> None:
        self._table = PublishedTable(spark, path)
        self._rules = rules

    def last_number(self) -> int:
        """Return the latest load number, or 0 if nothing has been loaded."""
        return self._table.latest().version

    def loads(self) -> list[str]:
        """Return the names of the stored loads."""
        return list(self._notes().loads)

    def cutoff(self) -> date | None:
        """Return the cut-off across all stored loads."""
        return common_cutoff(self._notes().feed_dates())

    def read(self, weeks: Collection[str]) -> DataFrame:
        """Read the daily totals for the given week groups without opening any other files."""
        return self._table.read_parts(filter_parts_by_group(weeks, self._table.parts()))

    def save(
        self, name: str, load_df: DataFrame, replace: bool, weekly_cutoff: date | None
    ) -> None:
        """Save a load. If ``name`` already exists, skip it unless ``replace`` is set.

        ``weekly_cutoff`` is the cut-off of the stored weekly totals, if any. Days included in those
        totals are retained so that the next update can detect which ones have left the windows.

        Raises:
            UnreadableYearError: If a sale that is or may later be in a window has an unparseable
                year. Nothing is saved.
            ValueError: If a replacement moves the cut-off back to days that have been dropped.
        """
        metadata = self._notes()
        load_number = self.last_number() + 1
        if name in metadata.loads and not replace:
            logger.info("Load %s was taken in before", name)
            return
        replaced_load = metadata.loads.pop(name, {"number": 0, "weeks": []})
        # Expiry uses the cut-off excluding this load, so the latest load can always be replaced.
        weekly_start = self._window_start(weekly_cutoff) if weekly_cutoff else date.max
        expired = metadata.expire(min(self._oldest_needed(metadata), weekly_start))
        complete_from = metadata.complete_from()
        latest_dates = find_feed_dates(load_df, self._rules)
        feed_dates = {
            feed: day.isoformat() for feed, day in latest_dates.items() if day
        }
        metadata.loads[name] = {"number": load_number, "feed_dates": feed_dates}
        min_date = self._oldest_needed(metadata)
        if min_date.isoformat() < complete_from:
            raise ValueError(f"Days before {complete_from} are gone; start a new state")

        retained_df = load_df.where(F.col("fisc_dt") >= date_literal(min_date))
        validate_years(retained_df)
        reportable_df = retained_df.where(
            not_null("sold_to_nbr") & is_attributed_by_store(self._rules)
        )
        dates = _dates_by_week(reportable_df)
        parts_to_compact = get_parts_to_compact(
            filter_parts_by_group(dates, metadata.dates)
        )
        rewritten = {
            *parts_to_compact,
            *filter_parts_by_group(replaced_load["weeks"], metadata.dates),
        }
        metadata.loads[name] |= {
            "weeks": sorted(dates),
            "saved_from": min_date.isoformat(),
        }
        metadata.replaced |= dict.fromkeys(replaced_load["weeks"], load_number)
        metadata.add_parts(load_number, dates, rewritten)

        daily_df = _aggregate_daily_totals(reportable_df).withColumn(
            "load_nbr", F.lit(load_number)
        )
        if rewritten:
            existing_df = self._table.read_parts(rewritten).where(
                F.col("fisc_dt") >= metadata.kept_from
            )
            daily_df = daily_df.unionByName(
                existing_df.where(F.col("load_nbr") != replaced_load["number"])
            )
        part = part_name(week_group("fisc_yr_wk"), load_number)
        self._table.put(
            daily_df,
            part,
            [*expired, *rewritten],
            asdict(metadata),
            gather=bool(rewritten),
        )

    def weeks_loaded_after(self, load_number: int) -> set[str]:
        """Return the week groups that had rows added by loads after ``load_number``."""
        later_loads = (
            load
            for load in self._notes().loads.values()
            if load["number"] > load_number
        )
        return {week for load in later_loads for week in load["weeks"]}

    def weeks_replaced_after(self, load_number: int) -> set[str]:
        """Return the week groups that had rows deleted by loads after ``load_number``."""
        return {
            week
            for week, replaced_by in self._notes().replaced.items()
            if replaced_by > load_number
        }

    def days_moved(self, old_cutoff: date | None) -> dict[str, list[date]]:
        """Return the dates that entered or left a window since ``old_cutoff``, by week group."""
        changed_dates = defaultdict(list)
        cutoff = self.cutoff()
        for part, days in self._notes().dates.items():
            for day in map(date.fromisoformat, days):
                if self._windows_of(day, old_cutoff) != self._windows_of(day, cutoff):
                    changed_dates[group_of(part)].append(day)
        return changed_dates

    def _windows_of(self, day: date, cutoff: date | None) -> list[bool]:
        return [
            bool(cutoff)
            and window.newest <= (cutoff - day) / timedelta(weeks=1) <= window.oldest
            for window in (self._rules.current_window, self._rules.year_ago_window)
        ]

    def _oldest_needed(self, metadata: _CommitMetadata) -> date:
        """Return the earliest date to retain.

        Everything is retained until all required feeds have been seen, because only until then can
        the cut-off move back.
        """
        feed_dates = metadata.feed_dates()
        if set(feed_dates) != set(self._rules.required_feeds):
            return date.min
        return self._window_start(common_cutoff(feed_dates))

    def _window_start(self, cutoff: date) -> date:
        return cutoff - timedelta(weeks=self._rules.history_weeks)

    def _notes(self) -> _CommitMetadata:
        scope = {name: sorted(getattr(self._rules, name)) for name in _SCOPE_FIELDS}
        metadata = self._table.latest().notes or asdict(_CommitMetadata(scope))
        if metadata["scope"] != scope or "loads" not in metadata:
            raise ValueError(
                "The saved totals were made under other rules; start a new state"
            )
        return _CommitMetadata(**metadata)


def _aggregate_daily_totals(sales: DataFrame) -> DataFrame:
    """Aggregate sales to daily totals, range-partitioned by week group and store.

    The output is sorted so that it compresses better on disk and in every later shuffle.
    """
    group_cols = list(dict.fromkeys(["week_group", "sold_to_nbr", *SALE_DIMENSIONS]))
    keyed_df = sales.select(
        week_group("fisc_yr_wk").alias("week_group"), *SALE_DIMENSIONS, *SALE_MEASURES
    )
    daily_df = aggregate_in_bounded_partitions(
        keyed_df, group_cols, measure_sums(*SALE_MEASURES), in_order=True
    )
    sorted_df = daily_df.sortWithinPartitions("week_group", "sold_to_nbr", "gtin")
    return sorted_df.select(*SALE_DIMENSIONS, *SALE_MEASURES)


def _dates_by_week(sales: DataFrame) -> dict[str, set[str]]:
    """Collect the distinct dates per week group. The result is small regardless of sales volume."""
    dates = defaultdict(set)
    for week, day in (
        sales.select(week_group("fisc_yr_wk"), "fisc_dt").distinct().collect()
    ):
        dates[week].add(day.isoformat())
    return dates
