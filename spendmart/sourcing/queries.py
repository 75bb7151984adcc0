"""Entry points that run each sourcing analysis directly on a source directory."""

from pyspark.sql import DataFrame, SparkSession

from spendmart.session import entry_point
from spendmart.sources.tables import Sources
from spendmart.sourcing import groups, offers
from spendmart.warehouse.star import SourceStarSchema, read_source_star


@entry_point
def product_supplier_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Explode each product's delimited supplier list into one row per entry."""
    sources = Sources(spark, source_dir)
    return offers.explode_supplier_ids(sources.products, sources.suppliers)


@entry_point
def single_source_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the share of each supplier's spend on products that no other supplier offers."""
    sources = Sources(spark, source_dir)
    product_suppliers = offers.listed_suppliers(sources.products, sources.suppliers)
    return offers.single_source_exposure(SourceStarSchema(sources), product_suppliers)


@entry_point
def supplier_consolidation_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Select a small set of suppliers that covers all active products, and assign each product to one of them."""
    sources = Sources(spark, source_dir)
    return offers.build_consolidation_plan(sources.products, sources.suppliers)


@entry_point
def supplier_substitution_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group suppliers that are connected, directly or transitively, by offering the same products."""
    sources = Sources(spark, source_dir)
    return groups.find_substitution_groups(
        sources.suppliers, offers.listed_suppliers(sources.products, sources.suppliers)
    )


@entry_point
def duplicate_supplier_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group supplier records by matching name or phone, with each group's total spend."""
    return groups.find_duplicate_groups(read_source_star(spark, source_dir))


@entry_point
def similar_supplier_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return pairs of supplier records whose normalized names are within edit distance 1."""
    return groups.find_similar_names(Sources(spark, source_dir).suppliers)
