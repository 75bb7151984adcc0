"""Revenue, volume and discounts per product."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmart.functions.money import to_money, percent, ratio, total
from spendmart.functions.rules import is_active
from spendmart.operators.ordered import (
    group_sum,
    row_number,
    running_sum,
    with_window_measures,
)
from spendmart.operators.pairs import find_frequent_pairs
from spendmart.storage.scratch import materialize
from spendmart.warehouse.star import StarSchema


def reorder_volume(star: StarSchema) -> DataFrame:
    """Return each active product with its reorder level, order line count and total units ordered."""
    return (
        star.product_sales(
            F.count("*").alias("lines"), F.sum("quantity").alias("total_units_ordered")
        )
        .filter(is_active())
        .selectExpr(
            "product_id",
            "supplier",
            "product_name",
            "category_name",
            "reorder_level",
            "coalesce(lines, 0) AS times_ordered",
            "total_units_ordered",
        )
        .orderBy(F.desc_nulls_last("total_units_ordered"), "product_id")
    )


def top_by_revenue(star: StarSchema, places: int = 10) -> DataFrame:
    """Return the top ``places`` products by net revenue. The average unit price is not weighted by quantity."""
    sales = star.product_sales(
        F.count("*").alias("times_ordered"),
        F.sum("quantity").alias("total_units"),
        total("net_amount").alias("total_revenue"),
        ratio(F.sum("unit_price"), F.count("*")).alias("avg_unit_price"),
    )
    return (
        sales.filter("times_ordered > 0")
        .select(
            "product_id",
            "product_name",
            "category_name",
            "supplier",
            "times_ordered",
            "total_units",
            "total_revenue",
            "avg_unit_price",
        )
        .orderBy(F.desc("total_revenue"), "product_id")
        .limit(places)
    )


def discount_leakage(star: StarSchema) -> DataFrame:
    """Roll up discount leakage (gross minus net) at the ``product``, ``category`` and ``total`` levels."""
    sales = star.product_sales(
        F.count("*").alias("lines"),
        F.count_if(F.col("discount") != 0).alias("discounted"),
        total("gross_amount").alias("gross"),
        total("net_amount").alias("net"),
    )
    product_cols = ["category_name", "product_id", "product_name"]
    level = F.when(F.grouping("product_id") == 0, "product").when(
        F.grouping("category_name") == 0, "category"
    )
    rollup = (
        sales.filter("lines > 0")
        .groupingSets([product_cols, ["category_name"], []], *product_cols)
        .agg(
            level.otherwise("total").alias("level"),
            F.sum("lines").alias("line_count"),
            F.sum("discounted").alias("discounted_lines"),
            total("gross").alias("gross_amount"),
            total("net").alias("net_amount"),
        )
    )
    return (
        rollup.select("level", *rollup.drop("level").columns)
        .withColumn("leakage", to_money(F.expr("gross_amount - net_amount")))
        .withColumn("leakage_pct", percent("leakage", "gross_amount"))
    )


def abc_classes(
    star: StarSchema, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign ABC classes to products with positive spend, by the share of category spend on higher-ranked products."""
    product_spend = star.product_sales(total("net_amount").alias("net_spend")).filter(
        "net_spend > 0"
    )
    ranked = with_window_measures(
        materialize(product_spend.select("product_id", "category_name", "net_spend")),
        ["category_name"],
        [F.desc("net_spend"), "product_id"],
        rank_in_category=row_number(),
        so_far=running_sum("net_spend"),
        overall=group_sum("net_spend"),
    )
    preceding_spend_x100 = F.expr("100 * (so_far - net_spend)")
    total_spend = F.col("overall")
    abc_class = (
        F.when(preceding_spend_x100 < total_spend * a_percent, "A")
        .when(preceding_spend_x100 < total_spend * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        "category_name",
        "net_spend",
        "rank_in_category",
        percent("so_far", "overall").alias("cumulative_pct"),
        abc_class.alias("abc_class"),
    )


def find_frequent_product_pairs(
    order_details: DataFrame, min_orders: int = 5
) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_orders`` orders, with their lift (observed / expected)."""
    valid_lines = order_details.filter(
        "order_id IS NOT NULL AND product_id IS NOT NULL AND quantity > 0"
    )
    baskets = materialize(
        valid_lines.selectExpr("order_id AS group", "product_id AS item").distinct()
    )
    basket_count = baskets.agg(F.count_distinct("group")).scalar()
    return (
        find_frequent_pairs(baskets, min_orders)
        .select("item_a", "item_b", "shared_groups", "groups_a", "groups_b")
        .toDF("product_a", "product_b", "pair_orders", "orders_a", "orders_b")
        .withColumn(
            "lift",
            F.expr("double(pair_orders)")
            * basket_count
            / F.expr("double(orders_a) * orders_b"),
        )
    )
