"""Synthetic order-system tables covering the edge cases that the source schema allows.

The data includes nulls in nullable columns, IDs spanning the 64-bit range, overflowing amounts, tied values, orphaned
foreign keys and duplicate change events. Every table is skewed, with one hot key holding about a third of the rows.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

LOWEST_ID = -(2**63)
HIGHEST_ID = 2**63 - 1
UNKNOWN_ID = 999_999

EDGE_CASE_TEXTS = (
    "",
    " ",
    " padded ",
    "Café",
    "Cafe\u0301",
    "東京",
    "🍋",
    "007",
    "NULL",
    "\\N",
    "#remark",
    "x" * 260,
    'say "hi"',
    '"',
    '""',
    "a,b",
    "back\\",
    "two\nlines",
    "two\r\nlines",
    "return\r",
    "\ttab",
    "\ufeffmarked",
)
_COMPANIES = (
    "Velmora Foods",
    "VELMORA-FOODS",
    "Velmora Food",
    "Velmora Goods",
    "Velmoar Foods",
    "Velmöra Foods",
    "Quillbrook",
    "Quilbrook",
    "Quillbrook🍋",
    "Quillbrook🍊",
    "ÉTOILE SUD",
    "étoile sud",
    "Abcd",
    "Abce",
    "---",
)
_CATEGORIES = ("Tea", "Tea", "Tea", "tea", "Tea ", "Spices", "Sweets", "")
_PHONES = (
    "555-0100-11",
    "(555) 010011",
    "555 0100 22",
    "555.0100.33",
    "n/a",
    "123456",
    "9" * 31,
)
_PRICES = tuple(
    map(
        Decimal,
        (
            "0.01",
            "0.35",
            "3.50",
            "3.50",
            "35.00",
            "100.10",
            "100.10",
            "999.99",
            "0",
            "-5.00",
        ),
    )
)
_DISCOUNTS = tuple(
    map(Decimal, ("0", "0", "0", "0.05", "0.125", "0.3333", "0.5", "1", "5", "-0.05"))
)
_START = datetime(2021, 12, 27)


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    return _SourceDataGenerator(seed).tables()


class _SourceDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        sizes = {
            "supplier": 24,
            "product": 50,
            "customer": 30,
            "employee": 20,
            "shipper": 2,
            "order": 260,
        }
        self.ids = {
            entity: [*range(size), LOWEST_ID, HIGHEST_ID, 2**53 + 1]
            for entity, size in sizes.items()
        }

    def tables(self) -> dict[str, list[dict]]:
        row_factories = {
            "supplier": lambda: self.company() | {"web_page": self.text()},
            "customer": lambda: self.company() | {"zip_postal_code": self.text()},
            "employee": lambda: self.person()
            | {"reports_to_id": self.reference("employee", nulls=0.15)},
            "product": self.product,
            "order": self.order,
        }
        tables = {
            "shippers": [
                {"id": id, "company": self.text()} for id in self.ids["shipper"]
            ]
        }
        for entity, make_row in row_factories.items():
            tables[f"{entity}s"] = [{"id": id} | make_row() for id in self.ids[entity]]
            tables[f"{entity}_changes"] = self.changes(
                entity, tables[f"{entity}s"], make_row
            )
        for order in tables["orders"]:
            order["received_at"] = (order["order_date"] or self.moment()) + timedelta(
                days=self.pick(0, 3, 200)
            )
        tables["order_details"] = self.details(
            {order["id"]: order["received_at"] for order in tables["orders"]}
        )
        for rows in tables.values():
            self.random.shuffle(rows)
        return tables | {"shipper_changes": self.shipper_changes(tables["shippers"])}

    def pick(self, *values, nulls: float = 0):
        return None if self.random.random() < nulls else self.random.choice(values)

    def text(self) -> str | None:
        return self.pick(*EDGE_CASE_TEXTS, nulls=0.1)

    def moment(self) -> datetime:
        time_of_day = self.pick(
            timedelta(), timedelta(hours=12), timedelta(days=1, microseconds=-1)
        )
        return _START + timedelta(days=15 * self.random.randrange(72)) + time_of_day

    def reference(self, entity: str, nulls: float = 0.03) -> int | None:
        return self.pick(
            *self.ids[entity],
            UNKNOWN_ID,
            *[1] * (len(self.ids[entity]) // 2),
            nulls=nulls,
        )

    def person(self) -> dict:
        location = {
            "country_region": self.pick("Norway", "norway", "Peru", "", nulls=0.2)
        }
        return location | {
            name: self.text()
            for name in ("first_name", "last_name", "job_title", "city")
        }

    def company(self) -> dict:
        return self.person() | {
            "company": self.pick(*_COMPANIES, self.text(), self.text()),
            "state_province": self.text(),
            "business_phone": self.pick(*_PHONES, nulls=0.4),
            "fax_number": self.pick(*_PHONES, nulls=0.4),
        }

    def product(self) -> dict:
        supplier_ids = [
            str(self.pick(*self.ids["supplier"], UNKNOWN_ID))
            for _ in range(self.pick(1, 1, 1, 1, 2, 2, 3))
        ]
        if self.random.random() < 0.25:
            bad_entry = self.pick(
                "", "01", "1 ", "+1", "1.0", "tbd", str(2**63), supplier_ids[0]
            )
            supplier_ids.insert(self.random.randrange(len(supplier_ids) + 1), bad_entry)
        return {
            "product_name": self.pick(
                "Green Tea", "BLACK TEA", "Smoked Pepper", "Honey Drops", self.text()
            ),
            "category": self.pick(*_CATEGORIES, nulls=0.1),
            "quantity_per_unit": self.text(),
            "list_price": self.pick(*_PRICES, nulls=0.1),
            "reorder_level": self.pick(0, 10, 10, 2**31 - 1, nulls=0.1),
            "discontinued": self.pick(*[0] * 8, 1, -1, nulls=0.05),
            "supplier_ids": self.pick(
                ";".join(supplier_ids), ",".join(supplier_ids), nulls=0.03
            ),
            "units_in_stock": self.pick(-4, 0, 5, 10, 11, 2**31 - 1, nulls=0.1),
            "units_on_order": self.pick(0, 0, 5, 2**31 - 1, nulls=0.2),
        }

    def order(self) -> dict:
        order_date = self.moment()
        ship_dates = [
            order_date + timedelta(hours=hours)
            for hours in (-30, 0, 1, 47, 72, 120, 121, 300)
        ]
        return {
            "customer_id": self.reference("customer"),
            "employee_id": self.reference("employee"),
            "shipper_id": self.reference("shipper", nulls=0.1),
            "order_date": self.pick(order_date, nulls=0.03),
            # The latest orders are all unshipped, so they fall outside the date dimension's range.
            "shipped_date": self.pick(
                *ship_dates,
                datetime(1970, 1, 1),
                nulls=0.1 + (order_date > datetime(2024, 10, 1)),
            ),
            "shipping_fee": self.pick(*_PRICES, nulls=0.1),
            "required_date": self.pick(
                *(order_date.date() + timedelta(days=days) for days in (-2, 0, 3, 5)),
                nulls=0.1,
            ),
        }

    def details(self, received_at_by_order: dict[int, datetime]) -> list[dict]:
        week = timedelta(days=7)
        epsilon = timedelta(microseconds=1)
        delays = (
            timedelta(),
            timedelta(),
            week,
            -week,
            week + epsilon,
            -week - epsilon,
            30 * week,
            -30 * week,
        )
        lines = []
        for _ in range(1300):
            order_id = self.reference("order")
            line = {
                "order_id": order_id,
                "product_id": self.reference("product"),
                "unit_price": self.pick(*_PRICES, nulls=0.02),
                "quantity": self.pick(1, 1, 3, 3, 7, 40, 0, -3, nulls=0.02),
                "discount": self.pick(*_DISCOUNTS, nulls=0.02),
                "received_at": received_at_by_order.get(order_id, _START)
                + self.pick(*delays),
            }
            lines += [line] * self.pick(*[1] * 30, 2, 3)
        # Overflow the fact table's gross amount only, net amount only, and both; the last case is large but fits.
        max_price = "99999999.99"
        extremes = (
            (max_price, 101, "0.5"),
            (max_price, 99, "-0.5"),
            ("9.99", -(2**31), "0"),
            ("1", 40000, "0"),
        )
        for price, quantity, discount in extremes * 3:
            overrides = {
                "unit_price": Decimal(price),
                "quantity": quantity,
                "discount": Decimal(discount),
            }
            lines.append(self.pick(*lines) | overrides)
        ids = [LOWEST_ID, HIGHEST_ID, *self.random.sample(range(2**40), len(lines) - 2)]
        return [{"id": id} | line for id, line in zip(ids, lines, strict=True)]

    def shipper_changes(self, snapshot: list[dict]) -> list[dict]:
        """Build the change log, including a late-arriving shipper that orders reference but the snapshot lacks."""
        late_shipper = {
            "change_id": -1,
            "id": UNKNOWN_ID,
            "changed_at": datetime(2024, 3, 1),
            "company": "Late",
        }
        change_log = self.changes(
            "shipper",
            snapshot,
            lambda: {"company": self.text(), "business_phone": self.text()},
        )
        return [
            *(change for change in change_log if change["id"] != UNKNOWN_ID),
            late_shipper,
        ]

    def changes(self, entity: str, snapshot: list[dict], make_row) -> list[dict]:
        snapshot_by_id = {row["id"]: row for row in snapshot}
        change_log = []
        for change_id in range(min(4 * len(snapshot), 240)):
            id, new_row = self.reference(entity, nulls=0), make_row()
            changed_columns = self.random.sample(
                sorted(new_row), min(self.pick(0, 1, 1, 4), len(new_row))
            )
            updates = {name: new_row[name] for name in changed_columns}
            metadata = {"change_id": change_id, "id": id, "changed_at": self.moment()}
            delete_flag = (
                {"deleted": self.random.random() < 0.2} if entity == "order" else {}
            )
            change_log += [
                snapshot_by_id.get(id, new_row) | updates | metadata | delete_flag
            ] * self.pick(*[1] * 9, 2)
        return change_log
