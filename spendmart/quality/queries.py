"""Entry points that run each check on a source folder. Post-load checks build a temporary warehouse first."""

from pyspark.sql import DataFrame, SparkSession

from spendmart.operators.frames import union_all
from spendmart.quality import anomalies, reconciliation, source_checks, star_checks
from spendmart.session import run_concurrently
from spendmart.sources.sizing import sized_entry_point
from spendmart.sources.tables import Sources
from spendmart.warehouse.build import (
    build_temporary_warehouse,
    build_warehouse,
    load_dimensions,
)
from spendmart.warehouse.schema import FACT_ORDER_LINES
from spendmart.warehouse.star import StoredStarSchema
from spendmart.warehouse.store import Warehouse


@sized_entry_point
def check_required_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count nulls in every source column that feeds a required warehouse column."""
    return source_checks.missing_values(Sources(spark, source_dir))


@sized_entry_point
def check_lengths_and_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return source values that are too long for their warehouse column or outside its valid range."""
    return source_checks.values_out_of_bounds(Sources(spark, source_dir))


@sized_entry_point
def find_orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return missing parent ids referenced by source rows, so that they can be fixed before a load."""
    return source_checks.orphan_references(Sources(spark, source_dir))


@sized_entry_point
def stale_dimension_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return dimension values that are out of sync with the source because the refresh never overwrites them."""
    return source_checks.find_stale_values(Sources(spark, source_dir))


@sized_entry_point
def double_entered_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return duplicate lines within each order, with the amount by which they may overstate spend."""
    return anomalies.double_entries(Sources(spark, source_dir).order_details)


@sized_entry_point
def price_outlier_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order lines priced at least ten times, or at most a tenth of, their product's median price."""
    return anomalies.price_outliers(Sources(spark, source_dir).order_details)


@sized_entry_point
def check_dimension_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count nulls and duplicates in the primary keys and source ids of the loaded dimensions."""
    warehouse = Warehouse.temporary(spark)
    load_dimensions(Sources(spark, source_dir), warehouse)
    return star_checks.dimension_keys(StoredStarSchema(warehouse))


@sized_entry_point
def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the rows that violate each of the nine foreign keys in the loaded star schema."""
    warehouse = build_temporary_warehouse(Sources(spark, source_dir))
    return star_checks.foreign_keys(StoredStarSchema(warehouse))


@sized_entry_point
def check_fact_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report which candidate grains are unique in the loaded fact table, with duplicate counts for the rest."""
    warehouse = build_temporary_warehouse(Sources(spark, source_dir))
    return star_checks.grains(warehouse.read(FACT_ORDER_LINES))


@sized_entry_point
def reconcile_fact_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile source order lines with the stored fact table, counting them as loaded or by rejection reason."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    run_concurrently(
        spark,
        lambda: build_warehouse(sources, warehouse),
        lambda: reconciliation.quarantine_rejected_lines(sources, warehouse),
    )
    return reconciliation.reconcile_line_counts(sources, warehouse)
