import math
import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from spendmart.functions import dates, money, text
from spendmart.functions.rules import SegmentRule, is_low_on_stock

LINE_SCHEMA = "unit_price decimal(10,2), quantity int, discount decimal(5,4)"


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression: Column, schema: str, rows: list) -> list:
        df = spark.createDataFrame(
            [row if isinstance(row, tuple) else (row,) for row in rows], schema
        )
        return [row[0] for row in df.select(expression).collect()]

    return evaluate_expression


def round_to_scale(value: Fraction, scale: int) -> Decimal:
    unscaled = math.floor(abs(value) * 10**scale + Fraction(1, 2))
    return Decimal(unscaled if value >= 0 else -unscaled).scaleb(-scale)


def test_net_amount_rounds_half_cents_away_from_zero(evaluate):
    lines = [
        (Decimal("100.10"), quantity, Decimal("0.05")) for quantity in (3, -3, None)
    ]
    assert evaluate(money.net_amount(), LINE_SCHEMA, lines) == [
        Decimal("285.29"),
        Decimal("-285.29"),
        None,
    ]


def test_amounts_are_storable_up_to_column_precision(evaluate):
    cases = {
        ("50000.00", 10_000, "-9.9999"): True,
        ("99999999.99", 100, "0"): True,
        ("-99999999.99", 100, "0"): True,
        ("50000000.00", 200, "0.5"): False,
        ("99999999.99", 100, "-0.0001"): False,
        ("1.00", None, "0"): False,
    }
    lines = [
        (Decimal(price), quantity, Decimal(discount))
        for price, quantity, discount in cases
    ]
    assert list(
        map(bool, evaluate(money.has_storable_amounts(), LINE_SCHEMA, lines))
    ) == list(cases.values())


@pytest.mark.parametrize("scale", [1, 2, 4])
def test_ratio_matches_exact_arithmetic(evaluate, scale):
    rng = random.Random(scale)
    cents = [
        (
            rng.randint(-(10**9), 10**9),
            rng.choice([-800, 7, 200, 2000, 10**6, 10**9 + 7]),
        )
        for _ in range(2000)
    ]
    just_below_midpoint = (5 * 10 ** (16 - scale) - 1, 10**17)
    cents.append(just_below_midpoint)
    rows = [(Decimal(a).scaleb(-2), Decimal(b).scaleb(-2)) for a, b in cents]
    ratios = evaluate(
        money.ratio("a", "b", scale), "a decimal(18,2), b decimal(18,2)", rows
    )
    assert ratios == [round_to_scale(Fraction(a, b), scale) for a, b in cents]


def test_growth_percent_requires_nonzero_prior_and_preserves_its_sign(evaluate):
    periods = [(17531, 20000), (5, 0), (5, None), (50, -100)]
    growth = evaluate(
        money.growth_percent("now", "prior"), "now int, prior int", periods
    )
    assert growth == [Decimal("-12.35"), None, None, Decimal("-150.00")]


def test_first_supplier_id_parses_only_canonical_integers(evaluate):
    cases = {"3;1": 3, "3,1": 3, "7": 7, str(2**63 - 1): 2**63 - 1}
    cases |= dict.fromkeys(
        ["1 ;2", "01", ";3", "", "tbd", "+1", "1.0", str(2**63), None]
    )
    assert evaluate(
        text.first_supplier_id(), "supplier_ids string", list(cases)
    ) == list(cases.values())


def test_normalizes_company_names_and_phone_numbers(evaluate):
    assert evaluate(
        text.normalize_company_name("name"),
        "name string",
        ["A-1 Foods, Inc.\n", "ÉTÉ 東京"],
    ) == ["a1foodsinc", "ÉtÉ東京"]
    # These phone numbers are fictitious.
    phones = ["(555) 01-00", "555 010", "n/a"]
    assert evaluate(text.normalize_phone("phone"), "phone string", phones) == [
        "5550100",
        None,
        None,
    ]


def test_date_key_round_trip(spark):
    days_df = spark.sql(
        "SELECT explode(sequence(DATE '2019-12-25', DATE '2020-03-05')) AS day"
    )
    keyed_df = days_df.withColumn("key", dates.date_key("day"))
    assert keyed_df.filter(dates.from_date_key("key") != F.col("day")).isEmpty()
    assert keyed_df.agg(F.min("key"), F.max("key")).first() == (20191225, 20200305)


@pytest.mark.parametrize(
    ("first_month", "periods"),
    [
        (7, [(2023, 4), (2024, 1)]),
        (1, [(2023, 2), (2023, 3)]),
        (2, [(2024, 2), (2024, 2)]),
    ],
)
def test_fiscal_year_is_labeled_by_end_year(evaluate, first_month, periods):
    period = F.struct(
        dates.fiscal_year("day", first_month), dates.fiscal_quarter("day", first_month)
    )
    assert (
        evaluate(period, "day date", [date(2023, 6, 30), date(2023, 7, 1)]) == periods
    )


def test_fiscal_year_rejects_invalid_start_month():
    with pytest.raises(ValueError, match="month 13"):
        dates.fiscal_year("day", 13)


def test_segment_thresholds_are_inclusive(evaluate):
    customers = [
        (Decimal(spend), order_count)
        for spend in ("10000.00", "9999.99")
        for order_count in (10, 9)
    ]
    assert evaluate(
        SegmentRule().label(),
        "lifetime_spend decimal(18,2), order_count int",
        customers,
    ) == [
        "High Value – Active",
        "High Value – Infrequent",
        "Low Value – Active",
        "Low Value – Infrequent",
    ]


def test_low_stock_flag_requires_active_product_and_known_levels(evaluate):
    schema = (
        "discontinued int, units_in_stock int, units_on_order int, reorder_level int"
    )
    low = [(0, 5, 5, 10), (0, -1, None, 0)]
    not_low = [
        (0, 6, 5, 10),
        (1, 0, 0, 10),
        (None, 0, 0, 10),
        (0, None, 0, 10),
        (0, 0, 0, None),
    ]
    assert evaluate(is_low_on_stock(), schema, low + not_low) == [True] * len(low) + [
        False
    ] * len(not_low)
