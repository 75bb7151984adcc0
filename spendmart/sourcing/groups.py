"""Supplier grouping: substitutes for the same products, and duplicate records of the same company."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmart.functions.money import to_money_or_zero, total
from spendmart.functions.text import normalize_company_name, normalize_phone
from spendmart.operators.components import connected_components, edges_by_shared_key
from spendmart.operators.frames import join_aggregate
from spendmart.operators.pairs import (
    find_one_edit_pairs,
    pair_linked_groups,
    pair_within_groups,
)
from spendmart.storage.scratch import materialize
from spendmart.warehouse.star import StarSchema

# Shorter names produce too many false positives at edit distance 1.
MIN_NAME_LENGTH = 5


def find_substitution_groups(suppliers: DataFrame, offers: DataFrame) -> DataFrame:
    """Assign each supplier to a group of suppliers that are transitively connected by shared products."""
    offers = materialize(offers)
    # All suppliers of a product share a group, so attributing it to one of them counts it once for the group.
    products = offers.groupBy("product_id").agg(
        F.min("supplier_id").alias("supplier_id")
    )
    return _assign_supplier_groups(
        suppliers.selectExpr("id AS supplier_id").join(
            products.groupBy("supplier_id").count(), "supplier_id", "left"
        ),
        edges_by_shared_key(offers, "supplier_id", "product_id"),
        F.expr("coalesce(sum(count), 0) AS group_products"),
    ).select("supplier_id", "group_id", "group_size", "group_products")


def find_duplicate_groups(star: StarSchema) -> DataFrame:
    """Group supplier records transitively by normalized name or phone, with net spend per record and per group."""
    keys = F.create_map(
        F.lit("name"),
        normalize_company_name("company_name"),
        F.lit("phone"),
        normalize_phone("phone"),
    )
    match_keys = star.suppliers.select(
        "supplier_id", F.explode(F.map_entries(keys)).alias("clue")
    ).filter("clue.value != ''")
    spend = star.lines().groupBy("supplier_key").agg(total("net_amount").alias("net"))
    suppliers = star.suppliers.join(spend, "supplier_key", "left")
    return _assign_supplier_groups(
        suppliers.select("supplier_id", to_money_or_zero("net").alias("net_spend")),
        edges_by_shared_key(match_keys, "supplier_id", "clue"),
        total("net_spend").alias("group_net_spend"),
    ).select("supplier_id", "group_id", "group_size", "net_spend", "group_net_spend")


def find_similar_names(suppliers: DataFrame) -> DataFrame:
    """Return all supplier pairs whose names are within edit distance 1, ignoring ASCII case and punctuation.

    Fuzzy matching runs on distinct names, regardless of how many records share a name.
    """
    records = suppliers.select(
        normalize_company_name("company").alias("text"),
        F.struct("id", "company", "country_region").alias("record"),
    ).filter(F.length("text") >= MIN_NAME_LENGTH)
    names = materialize(
        records.groupBy("text").agg(
            F.min("record.id").alias("item"), F.count("*").alias("size")
        )
    )

    records_with_group = records.join(names, "text")
    members = materialize(
        records_with_group.selectExpr(
            "item AS group", "size", "record.id AS item", "record"
        )
    )
    edges = find_one_edit_pairs(names.select("item", "text")).selectExpr(
        "item_a AS group_a", "item_b AS group_b"
    )
    exact_pairs = pair_within_groups(members.filter("size > 1"))
    fuzzy_pairs = pair_linked_groups(
        edges.join(names.selectExpr("item AS group_b", "size AS size_b"), "group_b"),
        members,
    )
    ordered_pair = (
        "least(record_a, record_b) AS a",
        "greatest(record_a, record_b) AS b",
    )
    pairs = exact_pairs.selectExpr(*ordered_pair, "0 AS distance").union(
        fuzzy_pairs.selectExpr(*ordered_pair, "1 AS distance")
    )
    return pairs.selectExpr(
        "a.id AS supplier_a",
        "b.id AS supplier_b",
        "a.company AS company_a",
        "b.company AS company_b",
        "distance",
        "coalesce(a.country_region = b.country_region, false) AS same_country",
    )


def _assign_supplier_groups(
    suppliers: DataFrame, edges: DataFrame, group_agg: Column
) -> DataFrame:
    """Add the minimum ID, size and ``group_agg`` of each supplier's connected component in ``edges``."""
    components = connected_components(edges).withColumnRenamed("node", "supplier_id")
    members = suppliers.join(components, "supplier_id", "left")
    members = materialize(
        members.withColumn("component", F.coalesce("component", "supplier_id"))
    )
    groups = members.groupBy("component").agg(
        F.min("supplier_id").alias("group_id"),
        F.count("*").alias("group_size"),
        group_agg,
    )
    return join_aggregate(members, groups, "component")
