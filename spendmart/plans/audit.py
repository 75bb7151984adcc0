"""Run all data quality checks as a single audit job."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmart.operators.frames import union_all
from spendmart.plans.publish import publish_all
from spendmart.quality import anomalies, reconciliation, source_checks, star_checks
from spendmart.sources.tables import Sources
from spendmart.storage.table import Table
from spendmart.warehouse.history import HISTORIES
from spendmart.warehouse.star import StoredStarSchema
from spendmart.warehouse.store import Warehouse

# SQL predicate that selects each check's failing rows. For checks not listed here, every row is a finding.
_FAILURE_CONDITIONS = {
    "required_values": "NOT passed",
    "dimension_keys": "NOT passed",
    "dimension_history": "NOT passed",
    "foreign_keys": "NOT passed",
    "fact_grain": "grain IN ('order_line_key', 'source_line') AND NOT holds",
    "reconciliation": f"fact_rows != if(outcome = '{reconciliation.LOADED}', line_count, 0)",
}


def publish_checks(
    sources: Sources, warehouse: Warehouse, output_dir: str
) -> list[Table]:
    """Validate the source tables and the warehouse just built from them, and publish each check's results."""
    star = StoredStarSchema(warehouse)

    def reconcile() -> DataFrame:
        reconciliation.quarantine_rejected_lines(sources, warehouse)
        return reconciliation.reconcile_line_counts(sources, warehouse)

    checks = {
        "required_values": partial(source_checks.missing_values, sources),
        "lengths_and_domains": partial(source_checks.values_out_of_bounds, sources),
        "orphan_references": partial(source_checks.orphan_references, sources),
        "double_entries": partial(anomalies.double_entries, sources.order_details),
        "price_outliers": partial(anomalies.price_outliers, sources.order_details),
        "dimension_keys": partial(star_checks.dimension_keys, star),
        "foreign_keys": partial(star_checks.foreign_keys, star),
        "fact_grain": partial(star_checks.grains, star.fact),
        "reconciliation": reconcile,
    }
    if histories := [
        history for history in HISTORIES if warehouse.holds(history.versions)
    ]:
        checks["dimension_history"] = lambda: union_all(
            star_checks.check_version_continuity(warehouse, history)
            for history in histories
        )
    return publish_all(warehouse.spark, checks, output_dir)


def count_findings(check_tables: Sequence[Table]) -> DataFrame:
    """Return the number of ``findings`` for each published check."""
    return union_all(
        table.read().agg(
            F.lit(table.spec.name).alias("check"),
            F.count_if(F.expr(_FAILURE_CONDITIONS.get(table.spec.name, "true"))).alias(
                "findings"
            ),
        )
        for table in check_tables
    )
