"""Analyses of each product's full supplier list. The star schema keeps only the first supplier."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmart.functions.money import positive_or_null, percent, total
from spendmart.functions.rules import is_active
from spendmart.functions.text import parse_canonical_id, split_supplier_ids
from spendmart.operators.cover import greedy_set_cover
from spendmart.storage.scratch import materialize
from spendmart.warehouse.star import StarSchema


def explode_supplier_ids(products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Return one row per product and distinct non-empty supplier list entry; ``supplier_id`` is null if unmatched."""
    entries = (
        products.select(
            F.col("id").alias("product_id"),
            F.posexplode(split_supplier_ids()).alias("index", "entry"),
        )
        .filter("entry != ''")
        .groupBy("product_id", "entry")
        .agg((F.min("index") + 1).alias("position"))
    )
    supplier_lookup = suppliers.selectExpr("id AS supplier_id", "company AS supplier")
    joined = entries.join(
        supplier_lookup,
        parse_canonical_id(F.col("entry")) == F.col("supplier_id"),
        "left",
    )
    return joined.withColumn("is_first", F.col("position") == 1)


def listed_suppliers(products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Return the distinct known suppliers of each product. A lower ``preference`` means earlier in its list."""
    entries = F.posexplode(F.array_distinct(split_supplier_ids())).alias(
        "preference", "entry"
    )
    return (
        products.select(F.col("id").alias("product_id"), entries)
        .select(
            "product_id",
            parse_canonical_id(F.col("entry")).alias("supplier_id"),
            "preference",
        )
        .join(suppliers.selectExpr("id AS supplier_id"), "supplier_id", "left_semi")
    )


def single_source_exposure(star: StarSchema, offers: DataFrame) -> DataFrame:
    """Return the product count and spend with no alternative supplier in ``offers``, per first-listed supplier."""
    is_single_source = F.col("count") == 1
    return (
        star.product_sales(total("net_amount").alias("net"))
        .filter("net IS NOT NULL")
        .join(offers.groupBy("product_id").count(), "product_id", "left")
        .groupBy("supplier_id", "supplier")
        .agg(
            F.count("*").alias("product_count"),
            F.count_if(is_single_source).alias("single_source_products"),
            total("net").alias("net_spend"),
            total(F.when(is_single_source, F.col("net"))).alias("single_source_spend"),
        )
        .withColumn(
            "single_source_pct",
            percent("single_source_spend", positive_or_null("net_spend")),
        )
    )


def build_consolidation_plan(products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Assign each active product to one of its listed suppliers, using greedy set cover to reduce the supplier count.

    Each product is assigned the first selected supplier in its list, so it keeps its current one where possible.
    """
    offers = materialize(listed_suppliers(products.filter(is_active()), suppliers))
    selected_suppliers = greedy_set_cover(
        offers.selectExpr("product_id AS item", "supplier_id AS holder")
    )
    return (
        offers.join(
            selected_suppliers.selectExpr("holder AS supplier_id", "true AS is_chosen"),
            "supplier_id",
            "left",
        )
        .groupBy("product_id")
        .agg(
            F.expr(
                "min_by(supplier_id, if(is_chosen, preference, NULL)) AS supplier_id"
            ),
            F.count("*").alias("listed_suppliers"),
        )
    )
