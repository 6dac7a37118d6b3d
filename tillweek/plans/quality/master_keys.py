"""Checks for join keys that would drop or duplicate fact rows in a join with master data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillweek.functions.columns import not_null
from tillweek.functions.text import normalize_account_number
from tillweek.operators.layout import union_all, with_constants
from tillweek.sources.inputs import read_tables


def compare_keys(
    key_kind: str, fact_keys: DataFrame, master_keys: DataFrame
) -> DataFrame:
    """Return fact keys missing or duplicated in ``master_keys``. Both inputs have one column."""
    facts = with_constants(fact_keys.toDF("key_value"), is_fact=True)
    master = with_constants(master_keys.toDF("key_value"), is_fact=False)
    fact_count = F.col("fact_rows")
    master_count = F.col("master_rows")
    return (
        union_all([facts, master])
        .where(not_null("key_value"))
        .groupBy("key_value")
        .agg(
            F.count_if("is_fact").alias("fact_rows"),
            F.count_if(~F.col("is_fact")).alias("master_rows"),
        )
        .where((fact_count > 0) & (master_count != 1))
        .select(
            F.lit(key_kind).alias("key_kind"),
            "key_value",
            F.when(master_count == 0, "missing").otherwise("repeated").alias("problem"),
            fact_count,
            master_count,
            (fact_count * (master_count - 1)).alias("row_change"),
        )
    )


def audit_master_keys(
    pos: DataFrame, ledger: DataFrame, accounts: DataFrame, products: DataFrame
) -> DataFrame:
    """Find missing and duplicate store, product and account keys. Accounts count once per name."""
    account_keys = (
        accounts.select("plan_to_nbr", "plan_to_nm").distinct().drop("plan_to_nm")
    )
    return union_all(
        [
            compare_keys(
                "store", pos.select("sold_to_nbr"), accounts.select("sold_to_nbr")
            ),
            compare_keys("product", pos.select("gtin"), products.select("gtin")),
            compare_keys(
                "account",
                ledger.select(normalize_account_number("plan_to_nbr")),
                account_keys,
            ),
        ]
    )


def master_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing or duplicate store, product and account keys, with affected row counts."""
    return audit_master_keys(
        *read_tables(spark, data_dir, "pos", "ledger", "accounts", "products")
    )
