"""Entity resolution that links sales history across renumbered stores and replaced barcodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillweek.functions.amounts import sum_amounts, sum_amounts_or_zero
from tillweek.functions.columns import not_null, fill_null
from tillweek.operators.graph import connected_components, resolve_chains
from tillweek.operators.joins import lookup_join
from tillweek.operators.layout import union_with_missing_columns
from tillweek.sources.inputs import read_tables
from tillweek.sources.scratch import stage


def link_stores(accounts: DataFrame) -> DataFrame:
    """Link each store to the lowest store number with the same external identifier.

    This gives the same connected components as linking all pairs, with one edge per master row.
    """
    external_ids = accounts.select(
        "sold_to_nbr", F.btrim("tdlinx_nbr", F.lit(" \t")).alias("identifier")
    ).where(not_null("sold_to_nbr") & (F.col("identifier") != ""))
    min_store_ids = external_ids.groupBy("identifier").agg(
        F.min("sold_to_nbr").alias("lowest_nbr")
    )
    return lookup_join(external_ids, min_store_ids, "identifier", "inner").drop(
        "identifier"
    )


def group_stores(accounts: DataFrame, pos: DataFrame) -> DataFrame:
    """Return each store with its group's ID (the lowest store number), size and total sales."""
    roots = connected_components(link_stores(accounts), "sold_to_nbr", "lowest_nbr")
    sales = pos.groupBy("sold_to_nbr").agg(sum_amounts("sale_val").alias("sale_val"))
    store_ids = accounts.where(not_null("sold_to_nbr")).select("sold_to_nbr").distinct()
    stores = stage(
        store_ids.join(
            roots.withColumnRenamed("node", "sold_to_nbr"), "sold_to_nbr", "left"
        )
        .join(sales, "sold_to_nbr", "left")
        .select(
            "sold_to_nbr",
            F.coalesce("root", "sold_to_nbr").alias("group_nbr"),
            "sale_val",
        )
    )
    group_totals = stores.groupBy("group_nbr").agg(
        F.count("*").alias("group_size"),
        sum_amounts_or_zero("sale_val").alias("group_sale_val"),
    )
    enriched = lookup_join(stores.drop("sale_val"), group_totals, "group_nbr", "inner")
    return enriched.select("sold_to_nbr", "group_nbr", "group_size", "group_sale_val")


def trace_barcode_lineage(products: DataFrame, pos: DataFrame) -> DataFrame:
    """Return each barcode with its final replacement and the total sales of its lineage.

    Conflicting replacements resolve to the lowest GTIN. A barcode whose replacement chain leads
    into a cycle maps to itself.
    """
    successors = (
        products.where(not_null("gtin", "repl_gtin"))
        .groupBy("gtin")
        .agg(F.min("repl_gtin").alias("repl_gtin"))
    )
    chains = resolve_chains(successors, "gtin", "repl_gtin").select(
        F.col("node").alias("gtin"),
        "last",
        "hops",
        F.col("last").isNull().alias("is_looping"),
    )
    sales = (
        union_with_missing_columns(
            [pos.select("gtin", "sale_val"), products.select("gtin")]
        )
        .where(not_null("gtin"))
        .groupBy("gtin")
        .agg(sum_amounts_or_zero("sale_val").alias("sale_val"))
    )
    has_cycle = fill_null("is_looping", False)
    barcodes = stage(
        lookup_join(sales, chains, "gtin").select(
            "gtin",
            F.coalesce("last", "gtin").alias("current_gtin"),
            F.when(~has_cycle, fill_null("hops", 0)).cast("int").alias("hops"),
            has_cycle.alias("is_looping"),
            "sale_val",
        )
    )
    lineage_totals = barcodes.groupBy("current_gtin").agg(
        sum_amounts_or_zero("sale_val").alias("lineage_sale_val")
    )
    enriched = lookup_join(barcodes, lineage_totals, "current_gtin", "inner")
    return enriched.select(*barcodes.columns, "lineage_sale_val")


def store_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve renumbered stores to a single entity using shared external identifiers."""
    return group_stores(*read_tables(spark, data_dir, "accounts", "pos"))


def barcode_lineage_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map barcodes to their current replacement to preserve sales history across pack changes."""
    return trace_barcode_lineage(*read_tables(spark, data_dir, "products", "pos"))
