"""Update the summary incrementally from point-of-sale loads, without rereading earlier loads.

State is kept in two tables partitioned by week number: ``days`` holds each load's daily totals and
``weeks`` holds the year-over-year rows. An update reads and writes only the weeks with days that
are new, replaced or moving into or out of a reporting window. Each table commits its checkpoint
atomically with its data, so a job can be interrupted at any point. Loads are validated before any
of their data is written.

Every published row includes the cutoff, so the target is always fully overwritten. That step uses
the current ledger and master data, so the result matches a full rebuild.
"""

from __future__ import annotations

from datetime import date
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillweek.config import DEFAULT_RULES, ReportingRules
from tillweek.operators.hot_keys import KEY_PART_COLUMN, BandedPartitioner, key_bucket
from tillweek.plans.summary.outline import plan_sales
from tillweek.plans.summary.refresh import (
    SummaryInputs,
    assemble_summary,
    ledger_section,
)
from tillweek.plans.summary.saved_days import DailyTotalsStore, week_group
from tillweek.plans.summary.sections import enrich_yoy_weeks, filter_reported_stores
from tillweek.plans.summary.year_over_year import build_yoy_comparison
from tillweek.session import run_concurrently
from tillweek.sources.published import PublishedTable
from tillweek.sources.scratch import stage, temporary_stages
from tillweek.sources.targets import publish

_PARTITION_KEY = ["week_group", "store_bucket"]


class IncrementalSummary:
    """A summary updated one named load at a time. After an interruption, retry the last load."""

    def __init__(
        self,
        spark: SparkSession,
        state_path: str,
        target: str,
        rules: ReportingRules = DEFAULT_RULES,
    ) -> None:
        self._days = DailyTotalsStore(spark, f"{state_path}/days", rules)
        self._weeks = PublishedTable(spark, f"{state_path}/weeks")
        self._target = target
        self._rules = rules

    def update(
        self, load_name: str, inputs: SummaryInputs, replace: bool = False
    ) -> DataFrame:
        """Ingest ``inputs.pos`` as ``load_name``, publish the summary and return the target.

        A load whose name was already ingested is skipped, unless ``replace`` is set.
        A load with an invalid year is rejected entirely and can be retried once corrected.
        """
        with temporary_stages():
            sections = run_concurrently(
                inputs.pos.sparkSession,
                partial(ledger_section, inputs, self._rules),
                partial(self._sales_section, load_name, inputs, replace),
            )
            return publish(assemble_summary(*sections), self._target)

    def absorb(self, load_name: str, load: DataFrame, replace: bool = False) -> None:
        """Ingest a load without publishing. The next update applies it to the target."""
        self._days.save(load_name, load, replace, self._paired_at())

    def loads(self) -> list[str]:
        """Return the names of all ingested loads."""
        return self._days.loads()

    def _sales_section(
        self, load_name: str, inputs: SummaryInputs, replace: bool
    ) -> DataFrame:
        self.absorb(load_name, inputs.pos, replace)
        cutoff, rules = self._days.cutoff(), self._rules
        weeks = self._refresh_weeks(cutoff)
        stores = filter_reported_stores(inputs.accounts, rules)
        return enrich_yoy_weeks(
            weeks, stores, inputs.products, inputs.calendar, cutoff, rules
        )

    def _paired_at(self) -> date | None:
        """Return the cutoff used to compute the stored year-over-year rows."""
        cutoff = self._weeks.latest().notes.get("cutoff")
        return cutoff and date.fromisoformat(cutoff)

    def _refresh_weeks(self, cutoff: date | None) -> DataFrame:
        """Apply all pending loads to the stored year-over-year rows and return the result."""
        last_applied = self._weeks.latest().notes.get("load_nbr", 0)
        latest = self._days.last_number()
        if last_applied == latest:
            return self._weeks.read()
        moved_days = self._days.days_moved(self._paired_at())
        replaced_weeks = self._days.weeks_replaced_after(last_applied)
        affected_weeks = {
            *moved_days,
            *replaced_weeks,
            *self._days.weeks_loaded_after(last_applied),
        }
        days = self._days.read(affected_weeks)
        if last_applied:
            is_new = (F.col("load_nbr") > last_applied) | week_group("fisc_yr_wk").isin(
                replaced_weeks
            )
            has_moved = F.col("fisc_dt").isin(set(chain(*moved_days.values())))
            existing = self._weeks.read_parts(affected_weeks - replaced_weeks)
            weeks = self._patch(existing, days, days.where(is_new | has_moved), cutoff)
            repartition = True
        else:
            partitioner = plan_sales(days, cutoff, self._rules).placement
            weeks = build_yoy_comparison(days, cutoff, self._rules, partitioner).drop(
                KEY_PART_COLUMN
            )
            repartition = not isinstance(partitioner, BandedPartitioner)
        checkpoint = {"load_nbr": latest, "cutoff": cutoff and cutoff.isoformat()}
        self._weeks.put(
            weeks, week_group("fisc_wk"), affected_weeks, checkpoint, repartition
        )
        return self._weeks.read()

    def _patch(
        self,
        existing: DataFrame,
        days: DataFrame,
        changed_days: DataFrame,
        cutoff: date | None,
    ) -> DataFrame:
        """Recompute year-over-year rows for changed (week, store bucket) keys, keeping the rest.

        There are at most 61 * 4096 such keys, so they can always be broadcast.
        """
        changed_keys = F.broadcast(
            stage(
                _with_partition_key(changed_days, "fisc_yr_wk")
                .select(_PARTITION_KEY)
                .distinct()
            )
        )
        affected = _with_partition_key(days, "fisc_yr_wk").join(
            changed_keys, _PARTITION_KEY, "left_semi"
        )
        unchanged = (
            _with_partition_key(existing, "fisc_wk")
            .join(changed_keys, _PARTITION_KEY, "left_anti")
            .drop(*_PARTITION_KEY)
        )
        partitioner = plan_sales(affected, cutoff, self._rules).placement
        recomputed = build_yoy_comparison(
            affected, cutoff, self._rules, partitioner
        ).drop(KEY_PART_COLUMN)
        return recomputed.unionByName(unchanged)


def _with_partition_key(df: DataFrame, week_col: str) -> DataFrame:
    return df.withColumns(
        dict(zip(_PARTITION_KEY, (week_group(week_col), key_bucket(["sold_to_nbr"]))))
    )
