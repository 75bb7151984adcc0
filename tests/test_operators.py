"""Compare the generic operators with brute-force reference implementations."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise, product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from spendmart.operators import ordered
from spendmart.operators.components import connected_components
from spendmart.operators.cover import OFFERS_PER_TASK, greedy_set_cover
from spendmart.operators.hierarchy import roll_up_hierarchy
from spendmart.operators.pairs import (
    find_frequent_pairs,
    find_one_edit_pairs,
    pair_within_groups,
)
from spendmart.operators.quantiles import compute_exact_quantiles
from tests.odd_rows import HIGHEST_ID, LOWEST_ID
from tests.support import (
    assert_greedy_set_cover,
    assert_same_rows,
    collect_by_key,
    column,
    settings,
)


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so that small tables keep multiple partitions."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def skewed(spark, many_slices):
    """Return a DataFrame with two thirds of its rows in the "busy" and null groups, and mostly null notes."""
    rng = random.Random(0)
    groups = ["busy", None] * 20 + [f"quiet {i}" for i in range(20)]
    rows = [
        (
            rng.choice(groups),
            id,
            rng.randint(-5, 20),
            id if rng.random() < 0.01 else None,
        )
        for id in range(600)
    ]
    rng.shuffle(rows)
    return spark.createDataFrame(
        rows, "team string, id bigint, amount bigint, note bigint"
    )


@pytest.mark.parametrize("by", [["team"], []])
def test_window_measures_match_native_window_functions(skewed, by):
    order_by = [F.desc("amount"), "id"]
    actual = ordered.with_window_measures(
        skewed,
        by,
        order_by,
        place=ordered.row_number(),
        so_far=ordered.running_sum("amount"),
        overall=ordered.group_sum("amount"),
        before=ordered.lag_value("id"),
        after=ordered.lead_value("id"),
        last_note=ordered.last_non_null("note"),
    )
    window = Window.partitionBy(*by).orderBy(*order_by)
    expected = skewed.withColumns(
        {
            "place": F.row_number().over(window),
            "so_far": F.sum("amount").over(window),
            "overall": F.sum("amount").over(Window.partitionBy(*by)),
            "before": F.lag("id").over(window),
            "after": F.lead("id").over(window),
            "last_note": F.last("note", ignorenulls=True).over(window),
        }
    )
    assert_same_rows(actual, expected)


def test_hot_groups_are_detected_and_split_across_partitions(skewed):
    assert len(ordered.find_hot_groups(skewed, ["team"])) == 2
    result = ordered.with_window_measures(
        skewed, ["team"], ["id"], place=ordered.row_number()
    )
    partition_ids = {
        row.task
        for row in result.withColumn("task", F.spark_partition_id()).collect()
        if row.team == "busy"
    }
    assert len(partition_ids) > 1


def test_hot_group_is_split_regardless_of_size_in_bytes(spark):
    df = spark.range(5000).withColumn("team", F.expr("if(id % 3 = 0, 0, id)"))
    materialized = map(
        pq.read_table,
        ordered.with_window_measures(
            df, ["team"], ["id"], place=ordered.row_number()
        ).inputFiles(),
    )
    # Skip the materialized input, whose files have no extra columns.
    hot_partitions = [
        table for table in materialized if table.column_names != df.columns
    ]
    assert len(hot_partitions) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sorted(
        id for table in hot_partitions for id in table["id"].to_pylist()
    ) == list(range(0, 5000, 3))


def test_global_row_numbers_are_contiguous(skewed):
    numbered = ordered.with_global_row_number(
        skewed, [F.desc("id")], "key", after=2**40
    )
    assert collect_by_key(numbered, "id", "key") == {
        id: 2**40 + 600 - id for id in range(600)
    }
    assert ordered.with_global_row_number(
        skewed.filter("id < 0"), ["id"], "key"
    ).isEmpty()


def test_exact_quantiles(skewed):
    quantiles = {"median": Fraction(1, 2), "p90": Fraction(9, 10)}
    amounts_by_team = defaultdict(list)
    for row in skewed.collect():
        amounts_by_team[row.team].append(row.amount)
    assert collect_by_key(
        compute_exact_quantiles(skewed, ["team"], "amount", quantiles),
        "team",
        *quantiles,
    ) == {
        team: tuple(
            sorted(values)[math.ceil(quantile * len(values)) - 1]
            for quantile in quantiles.values()
        )
        for team, values in amounts_by_team.items()
    }


@pytest.mark.parametrize("batch_rows", ["10000", "1"], ids=["one chunk", "many chunks"])
def test_connected_components_of_chain_star_and_pair_graphs(spark, batch_rows):
    chain = random.Random(0).sample(range(1500), 1500)
    star = [LOWEST_ID, HIGHEST_ID, *range(2000, 2800)]
    pairs = [[id, id + 1] for id in range(3000, 3040, 2)]
    edges = [
        *pairwise(chain),
        *((node, star[0]) for node in star),
        *map(tuple, pairs * 2),
        (9000, 9000),
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        component_by_node = collect_by_key(
            connected_components(spark.createDataFrame(edges, "a bigint, b bigint")),
            "node",
            "component",
        )
    members = defaultdict(set)
    for node, component in component_by_node.items():
        members[component].add(node)
    assert sorted(map(sorted, members.values())) == sorted(
        map(sorted, [chain, star, *pairs])
    )
    assert all(component in nodes for component, nodes in members.items())


def test_hierarchy_rollup_handles_deep_chains_and_cycles(spark):
    rng = random.Random(0)
    parents = {node: rng.choice([None, 777, *range(40)]) for node in range(40)}
    parents |= {node: node + 1 for node in range(100, 140)}
    parents |= {node: 200 + (node + 4) % 11 for node in range(200, 211)} | {
        300: 300,
        301: 300,
        302: 205,
    }
    ancestor_paths = {}
    for node in parents:
        path = ancestor_paths[node] = [node]
        while parents[path[-1]] in parents.keys() - set(path):
            path.append(parents[path[-1]])

    def compute_expected(node: int) -> tuple:
        subtree = [member for member, path in ancestor_paths.items() if node in path]
        has_cycle = parents[ancestor_paths[node][-1]] in parents
        return (
            *(
                (None, None)
                if has_cycle
                else (ancestor_paths[node][-1], len(ancestor_paths[node]) - 1)
            ),
            len(subtree),
            sum(subtree),
        )

    nodes = spark.createDataFrame(
        list(parents.items()), "node bigint, parent bigint"
    ).selectExpr("*", "node AS amount")
    assert collect_by_key(
        roll_up_hierarchy(nodes), "node", "top", "depth", "size", "total"
    ) == {node: compute_expected(node) for node in parents}


@pytest.mark.parametrize(
    "offers_per_task", [OFFERS_PER_TASK, 200], ids=["one task", "several tasks"]
)
def test_set_cover_is_subset_of_greedy_solution_without_redundant_sets(
    spark, offers_per_task
):
    rng = random.Random(0)
    offers = {
        (item, holder)
        for item in range(150)
        for holder in rng.sample(range(60), rng.choice([2, 2, 3, 5]))
    }
    offers |= {(item, 7) for item in range(0, 150, 3)} | {
        (1000, HIGHEST_ID),
        (1001, LOWEST_ID),
        (1001, 99),
    }
    cover = greedy_set_cover(
        spark.createDataFrame(sorted(offers), "item bigint, holder bigint"),
        offers_per_task,
    )
    assert_greedy_set_cover(column(cover, "holder"), offers)


def test_set_cover_stays_greedy_on_chain_exceeding_task_limit(spark):
    offers = {(item, holder) for item in range(4000) for holder in (item, item + 1)}
    cover = greedy_set_cover(
        spark.createDataFrame(sorted(offers), "item bigint, holder bigint"),
        offers_per_task=3000,
    )
    assert_greedy_set_cover(column(cover, "holder"), offers)


def test_set_cover_stays_greedy_on_grid_with_one_set_exceeding_task_limit(spark):
    coordinates = list(product(range(50), range(49)))
    edges = [(50 * a + b, 50 * a + b + 1) for a, b in coordinates] + [
        (50 * b + a, 50 * b + a + 50) for a, b in coordinates
    ]
    offers = {
        (item, holder) for item, holders in enumerate(edges) for holder in holders
    }
    offers |= {(-item, -1) for item in range(6000)}
    cover = greedy_set_cover(
        spark.createDataFrame(sorted(offers), "item bigint, holder bigint"),
        offers_per_task=5000,
    )
    assert_greedy_set_cover(column(cover, "holder"), offers)


@pytest.mark.parametrize("small_group", [128, 4])
def test_frequent_pairs_match_brute_force_on_large_groups(spark, small_group):
    rng = random.Random(0)
    groups = [
        sorted(rng.sample(range(60), size))
        for size in [60, 55, 40, 30, 30, 12, 9, *[1, 2, 3, 5] * 20]
    ]
    members = [(group, item) for group, items in enumerate(groups) for item in items]
    pairs = find_frequent_pairs(
        spark.createDataFrame(members, "group bigint, item bigint"), 5, small_group
    )
    pair_counts = Counter(pair for items in groups for pair in combinations(items, 2))
    expected = sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= 5
    )
    assert (
        sorted(map(tuple, pairs.select("item_a", "item_b", "shared_groups").collect()))
        == expected
    )


def test_blockwise_pairing_of_large_group_yields_all_pairs(spark):
    pairs = pair_within_groups(
        spark.range(30).selectExpr("0 AS group", "30 AS size", "id AS item"),
        block_size=4,
    )
    assert sorted(map(tuple, pairs.select("item_a", "item_b").collect())) == list(
        combinations(range(30), 2)
    )


def test_one_edit_pairs_match_brute_force(spark):
    words = [
        "".join(letters)
        for length in range(5)
        for letters in product("aé🍋", repeat=length)
    ]
    words += ["x" * 400 + suffix for suffix in ("", "y", "z", "yz")]

    def get_deletion_variants(word: str) -> list[str]:
        return [word[:i] + word[i + 1 :] for i in range(len(word))]

    def is_one_edit_apart(a: str, b: str) -> bool:
        is_substitution = (
            len(a) == len(b) and sum(x != y for x, y in zip(a, b, strict=True)) == 1
        )
        return (
            is_substitution
            or a in get_deletion_variants(b)
            or b in get_deletion_variants(a)
        )

    pairs = find_one_edit_pairs(
        spark.createDataFrame(list(enumerate(words)), "item bigint, text string")
    )
    expected = sorted(
        pair for pair in combinations(words, 2) if is_one_edit_apart(*pair)
    )
    assert sorted(map(tuple, pairs.select("text_a", "text_b").collect())) == expected
