"""Row builders for a minimal order dataset within a single month."""

from datetime import datetime
from decimal import Decimal


def day(day_of_month: int) -> datetime:
    return datetime(2024, 5, day_of_month)


def order(id: int, placed: int, shipped: int | None, **overrides) -> dict:
    dates = {
        "order_date": day(placed),
        "shipped_date": shipped and day(shipped),
        "received_at": day(placed),
    }
    return {"id": id, "customer_id": 1, "employee_id": 1} | dates | overrides


def make_line(id: int, **overrides) -> dict:
    """Build an order line whose ``order_id`` defaults to its own ID."""
    defaults = {
        "unit_price": Decimal(2),
        "quantity": 1,
        "discount": Decimal(0),
        "received_at": day(1),
    }
    return {"id": id, "order_id": id, "product_id": 1} | defaults | overrides


def make_change(after_image: dict) -> dict:
    values = {
        name: value for name, value in after_image.items() if name != "received_at"
    }
    return {"change_id": after_image["id"], "changed_at": day(20)} | values


def make_shop_tables(
    orders: list[dict], product_of: dict[int, int] | None = None, **overrides
) -> dict[str, list[dict]]:
    """Build source tables with one row per dimension and one line per order, sharing the order's ID."""
    product_by_order = {row["id"]: 1 for row in orders} | (product_of or {})
    return {
        **{name: [{"id": 1}] for name in ("suppliers", "customers", "employees")},
        "products": [{"id": 1, "supplier_ids": "1"}],
        "orders": orders,
        "order_details": [
            make_line(id, product_id=product_id)
            for id, product_id in product_by_order.items()
        ],
        **overrides,
    }
