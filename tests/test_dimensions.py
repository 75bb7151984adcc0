from datetime import date, datetime
from decimal import Decimal

import pytest

from spendmart.warehouse.calendar import Span, extend_calendar
from spendmart.warehouse.dimensions import PRODUCT, SHIPPER, SUPPLIER, load_dimension
from spendmart.warehouse.fact import add_source_ids
from spendmart.warehouse.schema import DIM_DATE, DIM_PRODUCT, DIM_SHIPPER
from tests.support import collect_by_key, column

pytestmark = pytest.mark.usefixtures("side_by_side")

JANUARY = datetime(2025, 1, 1)
FEBRUARY = datetime(2025, 2, 1)


def test_upsert_preserves_surrogate_keys_and_updates_only_refreshed_columns(
    make_sources, warehouse
):
    initial_rows = [
        {"id": 5, "company": "Swift", "business_phone": "old"},
        {"id": 9, "company": "Idle"},
    ]
    updated_rows = [
        {"id": 5, "company": None, "business_phone": "new"},
        {"id": 1, "company": "New", "business_phone": "new"},
    ]
    load_dimension(
        warehouse, SHIPPER, make_sources(shippers=initial_rows).shippers, JANUARY
    )
    for _ in range(2):
        load_dimension(
            warehouse, SHIPPER, make_sources(shippers=updated_rows).shippers, FEBRUARY
        )
        shippers_df = warehouse.read(DIM_SHIPPER)
        assert collect_by_key(
            shippers_df,
            "shipper_id",
            "shipper_key",
            "company_name",
            "phone",
            "created_at",
            "updated_at",
        ) == {
            5: (1, None, "old", JANUARY, FEBRUARY),
            9: (2, "Idle", None, JANUARY, JANUARY),
            1: (3, "New", "new", FEBRUARY, FEBRUARY),
        }


def test_product_keeps_original_supplier_on_reload(make_sources, warehouse):
    sources = make_sources(
        suppliers=[{"id": 1}, {"id": 3}],
        products=[
            {"id": 1, "supplier_ids": "3;1", "list_price": Decimal(5)},
            {"id": 2, "supplier_ids": "8;1"},
        ],
    )
    updated_sources = make_sources(
        products=[{"id": 1, "supplier_ids": "1", "list_price": Decimal(6)}]
    )
    load_dimension(warehouse, SUPPLIER, sources.suppliers)
    load_dimension(warehouse, PRODUCT, sources.products)
    load_dimension(warehouse, PRODUCT, updated_sources.products)
    products_df = add_source_ids(warehouse.read(DIM_PRODUCT), warehouse, SUPPLIER)
    assert collect_by_key(products_df, "product_id", "supplier_id", "unit_price") == {
        1: (3, 6)
    }


@pytest.mark.parametrize(
    ("placed", "shipped", "days"),
    [
        (
            datetime(2024, 2, 28, 23),
            datetime(2024, 3, 1, 1),
            [20240228, 20240229, 20240301],
        ),
        (datetime(2024, 2, 28), None, [20240228]),
        (datetime(2024, 2, 28), datetime(1970, 1, 1), [20240228]),
        (None, datetime(2024, 2, 28), []),
    ],
    ids=["times of day", "nothing shipped", "shipped before ordered", "no order date"],
)
def test_date_dimension_spans_first_order_to_last_shipment(
    make_sources, warehouse, placed, shipped, days
):
    orders_df = make_sources(
        orders=[{"id": 1, "order_date": placed, "shipped_date": shipped}]
    ).orders
    for _ in range(2):
        extend_calendar(warehouse, Span.of(orders_df))
        assert column(warehouse.read(DIM_DATE), "date_key") == days


def test_date_dimension_uses_iso_weeks_and_calendar_years(make_sources, warehouse):
    order = {
        "id": 1,
        "order_date": datetime(2019, 12, 29),
        "shipped_date": datetime(2019, 12, 30),
    }
    extend_calendar(warehouse, Span.of(make_sources(orders=[order]).orders))
    dates_df = warehouse.read(DIM_DATE)
    actual = collect_by_key(
        dates_df,
        "full_date",
        "year",
        "week_of_year",
        "day_of_week",
        "day_name",
        "is_weekend",
    )
    assert actual == {
        date(2019, 12, 29): (2019, 52, 1, "Sunday", 1),
        date(2019, 12, 30): (2019, 1, 2, "Monday", 0),
    }
