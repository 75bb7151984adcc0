from collections import Counter

from pyspark.sql import functions as F

from spendmart.sourcing import queries
from tests.support import assert_greedy_set_cover, collect_by_key, column, run_sql


def test_consolidation_plan_is_greedy_set_cover_of_active_products(spark, any_dir):
    sql = "FROM listed_suppliers WHERE product_id IN (SELECT id FROM src_products WHERE discontinued = 0)"
    offers = {(row["product_id"], row["supplier_id"]) for row in run_sql(any_dir, sql)}
    plan = queries.supplier_consolidation_plan(spark, any_dir)
    supplier_by_product = collect_by_key(plan, "product_id", "supplier_id")

    assert collect_by_key(plan, "product_id", "listed_suppliers") == Counter(
        product for product, _ in offers
    )
    assert set(supplier_by_product.items()) <= offers
    assert_greedy_set_cover(list(set(supplier_by_product.values())), offers)


def test_duplicate_suppliers_are_linked_transitively_by_name_and_phone(
    spark, make_sources
):
    # Synthetic names and phone numbers.
    records = [
        ("Velmora Foods", None),
        ("VELMORA-foods", "555 0100"),
        ("Quillbrook", "(555) 01-00"),
        ("5550100", "n/a"),
        ("---", "n/a"),
        ("...", None),
    ]
    suppliers = [
        {"id": id, "company": name, "business_phone": phone}
        for id, (name, phone) in enumerate(records)
    ]
    groups = queries.duplicate_supplier_groups(
        spark, make_sources(suppliers=suppliers).folder
    )
    assert collect_by_key(groups, "supplier_id", "group_id") == {
        0: 0,
        1: 0,
        2: 0,
        3: 3,
        4: 4,
        5: 5,
    }


def test_fuzzy_matching_common_names_yields_each_pair_once_across_partitions(
    spark, make_sources
):
    # Synthetic names.
    suppliers = [
        {"id": id, "company": ("Velmora Foods", "Velmora Goods")[id % 2]}
        for id in range(2400)
    ]
    pairs = queries.similar_supplier_names(
        spark, make_sources(suppliers=suppliers).folder
    ).filter("distance = 1")
    checksum = F.sum(
        (F.col("supplier_a") * 2400 + F.col("supplier_b")) * F.col("supplier_b")
    ).alias("checksum")
    partition_stats = (
        pairs.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .agg(F.count("*").alias("pairs"), checksum)
    )

    pair_counts = column(partition_stats, "pairs")
    assert sum(pair_counts) == 1200**2 > 2 * max(pair_counts)
    assert sum(column(partition_stats, "checksum")) == sum(
        (a * 2400 + b) * b for a in range(2400) for b in range(a + 1, 2400, 2)
    )
