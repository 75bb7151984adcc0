"""Tests for reporting and publishing from a warehouse."""

import pytest
from spendmart.reports import (
    categories,
    customers,
    employees,
    products,
    summaries,
    suppliers,
)
from spendmart.warehouse.star import SourceStarSchema, StoredStarSchema
from tests.support import assert_same_rows

pytestmark = pytest.mark.usefixtures("side_by_side")

REPORTS = [
    suppliers.spend_concentration,
    suppliers.shipping_performance,
    suppliers.scorecard,
    suppliers.rolling_spend,
    suppliers.price_index,
    categories.quarterly_spend,
    categories.fiscal_spend,
    categories.top_suppliers,
    categories.price_volume_bridge,
    products.reorder_volume,
    products.top_by_revenue,
    products.discount_leakage,
    products.abc_classes,
    customers.value_segments,
    customers.cohort_retention,
    employees.yearly_sales,
    summaries.headline_measures,
    summaries.spend_cube,
]


@pytest.mark.parametrize("report", REPORTS)
def test_warehouse_report_matches_source_report(odd_sources, odd_warehouse, report):
    assert_same_rows(
        report(StoredStarSchema(odd_warehouse)), report(SourceStarSchema(odd_sources))
    )
