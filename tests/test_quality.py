"""Data quality checks must detect faults injected into a warehouse load."""

import pytest
from pyspark.sql import functions as F

from spendmart.plans import audit
from spendmart.quality import star_checks
from spendmart.warehouse.build import build_temporary_warehouse
from spendmart.warehouse.schema import DIM_SHIPPER, FACT_ORDER_LINES
from spendmart.warehouse.star import StoredStarSchema
from tests.support import collect_by_key


@pytest.fixture(scope="module")
def faulty_warehouse(odd_sources):
    """Duplicate three fact rows with an orphan customer key, and one shipper with a new surrogate key."""
    warehouse = build_temporary_warehouse(odd_sources)
    fact = warehouse.table(FACT_ORDER_LINES)
    shippers = warehouse.table(DIM_SHIPPER)
    shippers.append(shippers.read().limit(1).withColumn("shipper_key", F.lit(99)))
    fact.append(
        fact.read().orderBy("line_id").limit(3).withColumn("customer_key", F.lit(-1))
    )
    return warehouse


def test_counts_orphan_rows(faulty_warehouse):
    star = StoredStarSchema(faulty_warehouse)
    fk_results = collect_by_key(
        star_checks.foreign_keys(star), "constraint_name", "orphan_rows", "passed"
    )
    assert fk_results["fk_fl_customer"] == (3, False)
    assert fk_results["fk_fl_product"] == (0, True)
    totals = star_checks.compute_yearly_control_totals(star).selectExpr(
        "sum(orphan_lines)", "sum(line_count - distinct_lines)"
    )
    assert totals.first() == (3, 3)


def test_duplicate_lines_fail_grain_check(faulty_warehouse):
    grains = collect_by_key(
        star_checks.grains(faulty_warehouse.read(FACT_ORDER_LINES)),
        "grain",
        "surplus_rows",
        "holds",
    )
    assert grains["order_line_key"] == grains["source_line"] == (3, False)


def test_detects_duplicate_natural_key(faulty_warehouse):
    failed_checks = star_checks.dimension_keys(
        StoredStarSchema(faulty_warehouse)
    ).filter("NOT passed")
    assert collect_by_key(failed_checks, "column_name", "surplus_rows") == {
        "shipper_id": 1
    }


def test_audit_distinguishes_faulty_load_from_valid_load(
    odd_sources, odd_warehouse, faulty_warehouse, tmp_path
):
    baseline_counts, faulty_counts = (
        collect_by_key(
            audit.count_findings(
                audit.publish_checks(odd_sources, warehouse, tmp_path)
            ),
            "check",
            "findings",
        )
        for warehouse in (odd_warehouse, faulty_warehouse)
    )
    injected_counts = {"dimension_keys": 1, "fact_grain": 2, "reconciliation": 1}
    assert not any(baseline_counts[check] for check in injected_counts)
    assert faulty_counts == baseline_counts | injected_counts | {
        "foreign_keys": baseline_counts["foreign_keys"] + 1
    }
