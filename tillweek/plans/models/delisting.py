"""Predict the risk that a store stops selling a product.

Quarters are 91-day intervals indexed backwards from the scoring date: quarter 0 ends on it, and
quarter -1 follows it. A logistic regression is trained on all earlier quarters, whose labels were
known on the scoring date, and then scores quarter 0.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillweek.functions.columns import fill_null, positive
from tillweek.functions.fiscal import DAYS_PER_QUARTER, DAYS_PER_WEEK, date_literal
from tillweek.operators.joins import lookup_join
from tillweek.plans.selections import LISTING_KEY, filter_known_listings
from tillweek.sources.inputs import read_tables
from tillweek.sources.scratch import stage

SCORING_DATE = date(2024, 5, 25)


def build_quarterly_features(pos: DataFrame, scoring_date: date) -> DataFrame:
    """Build one feature row per store, barcode and quarter with sales.

    The ``stopped`` label is true if the next quarter has no sales. ``idle_days`` and ``age_days``
    count the days to the quarter's end from its last and first sale, respectively.
    """
    end_date = date_literal(scoring_date)
    in_date_range = F.col("fisc_dt") <= F.date_add(end_date, DAYS_PER_QUARTER)
    days_back = F.datediff(end_date, "fisc_dt")
    days_left = F.pmod(days_back, DAYS_PER_QUARTER)
    week_bit = F.call_function(
        "shiftleft", F.lit(1), (days_left / DAYS_PER_WEEK).cast("int")
    )
    quarter = F.col("quarter")
    listing_window = Window.partitionBy(*LISTING_KEY).orderBy("quarter")
    sold_prev_quarter = F.lead(quarter).over(listing_window) == quarter + 1
    prev_selling_weeks = F.when(
        sold_prev_quarter, F.lead("selling_weeks").over(listing_window)
    )
    return (
        pos.where(in_date_range & positive("sale_qty"))
        .groupBy(*LISTING_KEY, F.floor(days_back / DAYS_PER_QUARTER).alias("quarter"))
        .agg(
            F.sum("sale_qty").alias("recent_qty"),
            F.bit_count(F.bit_or(week_bit)).alias("selling_weeks"),
            F.min(days_left).alias("idle_days"),
            F.max(days_left).alias("age_days"),
        )
        .withColumns(
            {
                "weeks_before": fill_null(prev_selling_weeks, 0),
                "stopped": ~F.lag(quarter).over(listing_window).eqNullSafe(quarter - 1),
            }
        )
        .where(quarter >= 0)
    )


def _with_peer_idle_days(quarterly: DataFrame) -> DataFrame:
    """Add the days since the last sale at store level and at barcode level for each quarter."""
    enriched = quarterly
    for key, col_name in (
        ("sold_to_nbr", "store_idle_days"),
        ("gtin", "product_idle_days"),
    ):
        recency = quarterly.groupBy(key, "quarter").agg(
            F.min("idle_days").alias(col_name)
        )
        enriched = lookup_join(enriched, recency, [key, "quarter"], "inner")
    return enriched


def _feature_vector() -> Column:
    """Build the feature vector from the idle fraction of the quarter and log-scaled counts.

    Sales gaps are weighted by prior sales frequency: a gap is a stronger signal for a barcode that
    sold regularly.
    """
    idle_days = F.col("idle_days")
    weeks = F.col("selling_weeks")
    missed_weeks = (
        idle_days * (weeks - 1) / (F.col("age_days") - idle_days + DAYS_PER_WEEK)
    )
    missed_weeks_at_prev_rate = idle_days * F.col("weeks_before") / DAYS_PER_QUARTER
    counts = [
        idle_days,
        weeks,
        missed_weeks,
        missed_weeks_at_prev_rate,
        "age_days",
        "recent_qty",
    ]
    counts += ["weeks_before", "store_idle_days", "product_idle_days"]
    return array_to_vector(F.array(idle_days / DAYS_PER_QUARTER, *map(F.log1p, counts)))


def score_delisting(
    pos: DataFrame,
    accounts: DataFrame,
    products: DataFrame,
    scoring_date: date = SCORING_DATE,
) -> DataFrame:
    """Score the risk of no sales next quarter for known store-barcode pairs that sold in quarter 0.

    Falls back to the idle fraction of the quarter unless the training data has both label classes.
    """
    quarterly = stage(
        filter_known_listings(
            build_quarterly_features(pos, scoring_date), accounts, products
        )
    )
    dataset = _with_peer_idle_days(quarterly).withColumn("features", _feature_vector())
    is_past = F.col("quarter") > 0
    output_cols = [*LISTING_KEY, "recent_qty", "stopped"]
    if quarterly.where(is_past).select("stopped").distinct().count() < 2:
        idle_fraction = F.col("idle_days") / DAYS_PER_QUARTER
        return dataset.where(~is_past).select(*output_cols, idle_fraction.alias("risk"))
    training = dataset.where(is_past).select(
        "features", F.col("stopped").cast("int").alias("label")
    )
    model = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4).fit(training)
    risk = vector_to_array(F.col("probability"))[1]
    return model.transform(dataset.where(~is_past)).select(
        *output_cols, risk.alias("risk")
    )


def delisting_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score delisting risk per store and product as an early warning for account teams."""
    return score_delisting(*read_tables(spark, data_dir, "pos", "accounts", "products"))
