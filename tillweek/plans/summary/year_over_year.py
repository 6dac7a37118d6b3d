"""Compare weekly point-of-sale totals with the same fiscal week of the previous year.

This is the summary's most expensive step. Sales are read once and shuffled once, by store. Year-ago
sales are shifted forward a year and aggregated alongside current sales, so the aggregation, the
year-over-year match and the join with the store master all reuse that partitioning.

The exception is a hot key, a store with more than one task's share of the rows: its sales are read
separately, pre-aggregated by day, and then split across partitions by barcode.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillweek.config import DEFAULT_RULES, ReportingRules, WeekWindow
from tillweek.functions.amounts import measure_sums
from tillweek.functions.columns import first_matching_label, not_null
from tillweek.functions.fiscal import in_week_window, parse_year, week_number, week_year
from tillweek.operators.hot_keys import KEY_PART_COLUMN, KeyPartitioner
from tillweek.operators.layout import union_all, explode_by_conditions
from tillweek.operators.packed_measures import shuffle_packed
from tillweek.plans.summary.cutoff import find_cutoff
from tillweek.plans.summary.outline import (
    STORE_PARTITIONER,
    in_either_window,
    plan_sales,
)
from tillweek.sources.inputs import read_table
from tillweek.sources.schemas import SALE_COLUMNS, SALE_DIMENSIONS, SALE_MEASURES

CURRENT = "CUR"
YEAR_AGO = "LY"
BOTH_YEARS = "BOTH"

YEAR_AGO_NAMES = {name: f"yr_ago_{name}" for name in SALE_MEASURES}
YOY_MEASURES = tuple(name for pair in YEAR_AGO_NAMES.items() for name in pair)

# With the week number, these columns match a week to its year-ago row. Product type is excluded.
_SERIES_KEY = ("src_nm", "retlr_nm", "sold_to_nbr", "gtin")

_JOIN_KEY = (*_SERIES_KEY, "fisc_yr", "fisc_wk", "unpaired_in")

# Maps each window to the array column that holds its totals by product type.
_WINDOW_COLUMNS = {CURRENT: "current", YEAR_AGO: "year_ago"}

# Bit widths for packing a typical sale's measures during the shuffle. They do not affect results.
_MEASURE_BITS = {"sale_qty": 12, "sale_vol_lb_val": 20, "sale_val": 31}


def aggregate_weekly_sales(
    pos: DataFrame, cutoff: date | None, window: WeekWindow
) -> DataFrame:
    """Aggregate sales in ``window`` by feed, source fiscal week, retailer, store, barcode and type.

    The window is bounded by dates, so its first and last weeks can be partial.
    """
    week_cols = [
        week_year("fisc_yr_wk").alias("fisc_yr"),
        week_number("fisc_yr_wk").alias("fisc_wk"),
    ]
    return (
        pos.where(in_week_window("fisc_dt", cutoff, window))
        .groupBy(
            "src_nm", *week_cols, "retlr_nm", "sold_to_nbr", "gtin", "gtin_type_cd"
        )
        .agg(*measure_sums(*SALE_MEASURES))
    )


def group_yoy_weeks(
    pos: DataFrame,
    cutoff: date | None,
    rules: ReportingRules = DEFAULT_RULES,
    partitioner: KeyPartitioner = STORE_PARTITIONER,
) -> DataFrame:
    """Return one row per feed, retailer, store, barcode and report week with sales in either year.

    ``current`` and ``year_ago`` are arrays of that year's totals, with one entry per product type.
    """
    sales = pos.where(in_either_window(cutoff, rules)).select(*SALE_COLUMNS)
    if partitioner.is_hot is not None:
        hot_sales_by_day = sales.where(partitioner.is_hot).groupBy(*SALE_DIMENSIONS)
        hot_daily_df = hot_sales_by_day.agg(*measure_sums(*SALE_MEASURES))
        sales = sales.where(~partitioner.is_hot).unionByName(hot_daily_df)
    sales = _explode_by_window(_repartition_sales(sales, cutoff, rules, partitioner))
    key_cols = [*_JOIN_KEY, *partitioner.part_columns]
    type_totals = sales.groupBy(*key_cols, "window_cd", "gtin_type_cd").agg(
        *measure_sums(*SALE_MEASURES)
    )
    entry = F.struct("gtin_type_cd", *SALE_MEASURES)
    # A window function sorts the rows once, whereas groupBy with collect_list would sort twice.
    window_spec = Window.partitionBy("sort_key", *key_cols).orderBy("gtin_type_cd")
    full_frame = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    array_cols = {
        c: F.collect_list(F.when(_is_in_window(w), entry)).over(full_frame)
        for w, c in _WINDOW_COLUMNS.items()
    }
    return (
        type_totals.withColumn("sort_key", _sort_key())
        .withColumns({**array_cols, "entry_nbr": F.row_number().over(window_spec)})
        .where(F.col("entry_nbr") == 1)
        .select(*key_cols, *array_cols)
        .drop("unpaired_in")
    )


def _sort_key() -> Column:
    """Pack store, series and week hashes into one long to avoid costly string comparisons in sorts.

    The key clusters rows by store and series, so they compress well on disk.
    """
    store_bits = F.shiftleft(F.hash("sold_to_nbr").cast("long"), 32)
    series_bits = F.shiftleft(F.hash(*_SERIES_KEY).bitwiseAND(0xFFFF).cast("long"), 16)
    return store_bits.bitwiseOR(series_bits).bitwiseOR(
        F.hash("fisc_yr", "fisc_wk").bitwiseAND(0xFFFF)
    )


def _repartition_sales(
    sales: DataFrame,
    cutoff: date | None,
    rules: ReportingRules,
    partitioner: KeyPartitioner,
) -> DataFrame:
    """Repartition sales after replacing the sale date with one flag per window.

    Rows then differ mainly in barcode and packed measures, so they compress well.
    """
    flags = {
        f"in_{label}": in_week_window("fisc_dt", cutoff, window)
        for label, window in _windows(rules)
    }
    flagged_df = sales.withColumns(flags).drop("fisc_dt")
    return shuffle_packed(
        flagged_df, _MEASURE_BITS, lambda df: partitioner.shuffle(df, "gtin")
    )


def _explode_by_window(pos: DataFrame) -> DataFrame:
    """Explode each sale into one row per window it falls in and derive its ``_JOIN_KEY``."""
    conditions = {name: F.col(f"in_{name}") for name in _WINDOW_COLUMNS}
    source_year = week_year("fisc_yr_wk")
    next_year = parse_year(source_year) + 1
    is_current = _is_in_window(CURRENT) & not_null(next_year)
    return explode_by_conditions(pos, "window_cd", conditions).withColumns(
        {
            "fisc_yr": F.when(is_current, source_year).otherwise(
                next_year.cast("string")
            ),
            "fisc_wk": week_number("fisc_yr_wk"),
            # Null join keys must never match, so tag them with their window to keep them separate.
            "unpaired_in": F.when(
                ~not_null(*_SERIES_KEY, "fisc_yr_wk"), F.col("window_cd")
            ),
        }
    )


def _windows(rules: ReportingRules) -> list[tuple[str, WeekWindow]]:
    return [(CURRENT, rules.current_window), (YEAR_AGO, rules.year_ago_window)]


def _is_in_window(window: str) -> Column:
    return F.col("window_cd") == window


def build_yoy_comparison(
    pos: DataFrame,
    cutoff: date | None,
    rules: ReportingRules = DEFAULT_RULES,
    partitioner: KeyPartitioner = STORE_PARTITIONER,
) -> DataFrame:
    """Match weekly sales in the current window with those in the year-ago window.

    Equivalent to a full outer join. Product type is not part of the join key, so a week with
    several types repeats the other year's amounts. ``avail`` indicates which years a row has.
    """
    avail_cases = [
        (YEAR_AGO, ~not_null("now", "fisc_wk")),
        (CURRENT, F.isnull("before")),
    ]
    return (
        group_yoy_weeks(pos, cutoff, rules, partitioner)
        .withColumn("now", F.explode_outer("current"))
        .withColumn("before", F.explode_outer("year_ago"))
        .select(
            "src_nm",
            "fisc_yr",
            "fisc_wk",
            "retlr_nm",
            "sold_to_nbr",
            "gtin",
            F.coalesce("now.gtin_type_cd", "before.gtin_type_cd").alias("gtin_type_cd"),
            *(f"now.{name}" for name in SALE_MEASURES),
            *(
                F.col(f"before.{name}").alias(alias)
                for name, alias in YEAR_AGO_NAMES.items()
            ),
            first_matching_label(avail_cases, otherwise=BOTH_YEARS).alias("avail"),
            *partitioner.part_columns,
        )
    )


def union_window_sales(
    pos: DataFrame, cutoff: date | None, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Union both windows' weekly sales, labelled by ``window_cd``. Shared days count in both."""
    return union_all(
        aggregate_weekly_sales(pos, cutoff, window).select(
            F.lit(label).alias("window_cd"), "*"
        )
        for label, window in _windows(rules)
    )


def pos_weekly_windows(
    spark: SparkSession, data_dir: str, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Roll up sales to fiscal weeks within the current and year-ago windows."""
    pos = read_table(spark, data_dir, "pos")
    return union_window_sales(pos, find_cutoff(pos, rules), rules)


def pos_year_over_year(
    spark: SparkSession, data_dir: str, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Compare weekly store and product sales with the same fiscal week of the previous year."""
    pos = read_table(spark, data_dir, "pos")
    cutoff, partitioner = plan_sales(pos, rules=rules)
    return build_yoy_comparison(pos, cutoff, rules, partitioner).drop(KEY_PART_COLUMN)
