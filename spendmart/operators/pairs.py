"""Exact similarity joins: items that co-occur in several groups, and strings at edit distance 1."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendmart.session import get_shuffle_partitions
from spendmart.storage.scratch import materialize

# Up to this group size, generating all pairs costs little more than reading the rows.
SMALL_GROUP_THRESHOLD = 128


def find_frequent_pairs(
    members: DataFrame,
    min_support: int,
    small_group_threshold: int = SMALL_GROUP_THRESHOLD,
) -> DataFrame:
    """Find item pairs that co-occur in at least ``min_support`` groups, given distinct ``(group, item)`` rows.

    Returns ``item_a`` < ``item_b``, each item's group count (``groups_a``, ``groups_b``) and ``shared_groups``.

    Prefix filtering (Chaudhuri, Ganti and Kaushik, 2006) avoids expanding huge groups into all their pairs. Up to
    ``min_support - 1`` of each item's largest groups are excluded from candidate generation, since a qualifying pair
    must share at least one other group. Excluded groups are checked only for candidates that could reach the threshold.
    """
    large_groups = materialize(
        members.groupBy("group")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > small_group_threshold)
    )
    large_group_members = members.join(large_groups, "group")
    frequent_items = materialize(
        _find_frequent_items(members, large_group_members, min_support)
    )
    prefix_members = (
        members.join(large_groups, "group", "left")
        .join(frequent_items, "item")
        .filter("NOT array_contains(set_aside, group)")
    )
    prefix_members = materialize(
        prefix_members.select(
            "group", "size", "item", F.size("set_aside").alias("spare")
        )
    )

    candidate_pairs = (
        pair_within_groups(prefix_members, small_group_threshold)
        .groupBy("item_a", "item_b")
        .agg(
            F.count("*").alias("seen"),
            F.max(F.least("spare_a", "spare_b")).alias("spare"),
        )
        .filter(F.col("seen") + F.col("spare") >= min_support)
        .join(_suffix_columns(frequent_items, "a"), "item_a")
        .join(_suffix_columns(frequent_items, "b"), "item_b")
    )
    lookups = candidate_pairs.withColumn(
        "group", F.explode_outer(F.array_union("set_aside_a", "set_aside_b"))
    ).withColumn(
        "item", F.expr("if(array_contains(set_aside_a, group), item_b, item_a)")
    )
    return (
        lookups.join(
            large_group_members.selectExpr("group", "item", "true AS is_member"),
            ["group", "item"],
            "left",
        )
        .groupBy("item_a", "item_b", "groups_a", "groups_b")
        .agg((F.max("seen") + F.count("is_member")).alias("shared_groups"))
        .filter(F.col("shared_groups") >= min_support)
    )


def find_one_edit_pairs(texts: DataFrame) -> DataFrame:
    """Find pairs of ``(item, text)`` rows at edit distance 1, suffixed ``_a`` and ``_b``. Texts must be unique.

    Each text is indexed by itself and by all its single-character deletions. Texts one edit apart share a join key,
    either with the same position deleted (a substitution) or with one text unchanged (an insertion). The join therefore
    yields only true matches, and bucket size is bounded by the alphabet rather than by the number of texts.
    """
    # Position 0 produces the original text, with no character deleted.
    variants = texts.selectExpr(
        "item", "text", "explode(sequence(0, length(text))) AS gap"
    ).selectExpr(
        "item",
        "gap",
        "xxhash64(left(text, gap - 1) || substr(text, gap + 1)) AS variant",
    )
    join_condition = F.expr(
        "variant_a = variant_b AND item_a < item_b AND (gap_a = gap_b OR gap_a = 0 OR gap_b = 0)"
    )
    candidate_pairs = _suffix_columns(variants, "a").join(
        _suffix_columns(variants, "b").hint("merge"), join_condition
    )
    return (
        candidate_pairs.select("item_a", "item_b")
        .distinct()
        .join(_suffix_columns(texts, "a"), "item_a")
        .join(_suffix_columns(texts, "b"), "item_b")
        .filter(F.levenshtein("text_a", "text_b", 1) == 1)
    )


def pair_within_groups(
    members: DataFrame, block_size: int = SMALL_GROUP_THRESHOLD
) -> DataFrame:
    """Self-join on ``group`` to generate pairs with ``item_a`` < ``item_b``. Columns are suffixed ``_a`` and ``_b``.

    Use only when all pairs of a group are needed. Large groups are split into blocks that are joined in separate tasks,
    based on the ``size`` column, which may be null for small groups.
    """
    left_df = _suffix_columns(members, "a").selectExpr(
        "*", "group_a AS group_b", "size_a AS size_b"
    )
    return _join_group_b_members(left_df, members, block_size).filter("item_a < item_b")


def pair_linked_groups(
    links: DataFrame, members: DataFrame, block_size: int = SMALL_GROUP_THRESHOLD
) -> DataFrame:
    """For each row of ``links``, cross join the members of ``group_a`` and ``group_b``, whose size is ``size_b``.

    ``members`` has the same columns and gets the same suffixes as in :func:`pair_within_groups`. ``group_b`` is split
    into blocks that are joined in separate tasks.
    """
    return _join_group_b_members(
        links.join(_suffix_columns(members, "a"), "group_a"), members, block_size
    )


def _join_group_b_members(
    left_df: DataFrame, members: DataFrame, block_size: int
) -> DataFrame:
    replicated_df = left_df.withColumn(
        "block_b",
        F.explode(F.sequence(F.lit(0), _block_count("size_b", block_size) - 1)),
    )
    salted_members = members.withColumn(
        "block", F.pmod(F.xxhash64("item"), _block_count("size", block_size))
    )
    # Set the partition count explicitly: Spark would coalesce the small blocks without accounting for join fan-out.
    partitioned_df = replicated_df.drop("size_b").repartition(
        get_shuffle_partitions(left_df.sparkSession), "group_b", "block_b"
    )
    return partitioned_df.join(
        _suffix_columns(salted_members, "b").hint("merge"), ["group_b", "block_b"]
    ).drop("block_b")


def _block_count(size_col: str, block_size: int) -> Column:
    return F.coalesce(F.ceil(F.col(size_col) / block_size), F.lit(1))


def _find_frequent_items(
    members: DataFrame, large_group_members: DataFrame, min_support: int
) -> DataFrame:
    """Return items that meet ``min_support``, with their ``groups`` count and excluded large groups (``set_aside``)."""
    size_rank = F.row_number().over(
        Window.partitionBy("item").orderBy(F.desc("size"), "group")
    )
    # Spark also applies the row_number limit before the shuffle, so a hot item doesn't overload one task.
    largest_groups = large_group_members.withColumn("place", size_rank).filter(
        F.col("place") < min_support
    )
    excluded_groups = largest_groups.groupBy("item").agg(
        F.collect_list("group").alias("set_aside")
    )
    frequent_items = (
        members.groupBy("item")
        .agg(F.count("*").alias("groups"))
        .filter(F.col("groups") >= min_support)
    )
    return frequent_items.join(excluded_groups, "item", "left").withColumn(
        "set_aside", F.coalesce("set_aside", F.array())
    )


def _suffix_columns(df: DataFrame, suffix: str) -> DataFrame:
    return df.toDF(*(f"{name}_{suffix}" for name in df.columns))
