"""Roll up values over a parent-child hierarchy that may be deep, skewed or cyclic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmart.operators.frames import join_aggregate
from spendmart.storage.scratch import materialize, release

_TOTAL_TYPE = "decimal(38,2)"


def roll_up_hierarchy(nodes: DataFrame) -> DataFrame:
    """Compute the root (``top``), ``depth``, and subtree ``size`` and ``total`` of each ``(node, parent, amount)`` row.

    A node with a null or unknown parent is a root. Nodes that lead into a cycle have a null root and depth, and the
    subtree of a node on a cycle is every node that leads into that cycle.

    Uses pointer jumping: each iteration adds a node's partial subtree totals to the ancestor it points to (``ahead``)
    and doubles the pointer's distance. This takes log(depth) iterations over one row per node, whereas listing all
    ancestors would take O(nodes * depth) rows.
    """
    nodes = materialize(nodes.select("node", "parent", "amount"))
    state = materialize(_init_pointers(nodes))
    prev_target_count = None
    target_count = _measure_progress(state)[0]
    converged = not target_count
    while not converged:
        prev_state = state
        state = materialize(_jump_pointers(state))
        release(prev_state)
        prev_target_count, (target_count, updated_count) = (
            target_count,
            _measure_progress(state),
        )
        # Once the target count stops decreasing, only cycles remain; "lowest" must still propagate around them.
        converged = not target_count or (
            target_count == prev_target_count and not updated_count
        )
    return _resolve_cycles(state)


def _init_pointers(nodes: DataFrame) -> DataFrame:
    """Point each node at its parent.

    ``lowest`` tracks the minimum node id on the path to ``ahead`` and eventually serves as the cycle id.
    """
    parents = nodes.selectExpr("node AS parent", "node AS ahead")
    return nodes.join(parents, "parent", "left").selectExpr(
        "node",
        "amount",
        "ahead",
        "if(ahead IS NULL, node, NULL) AS top",
        "if(ahead IS NULL, 0L, 1L) AS depth",
        "node AS lowest",
        "true AS lowered",
        "1L AS size",
        f"cast(amount AS {_TOTAL_TYPE}) AS total",
    )


def _jump_pointers(state: DataFrame) -> DataFrame:
    ancestor_state = state.selectExpr(
        "node AS ahead", "struct(ahead, top, depth, lowest) AS beyond"
    )
    descendant_totals = (
        state.filter("ahead IS NOT NULL")
        .groupBy(F.col("ahead").alias("node"))
        .agg(F.sum("size").alias("size_below"), F.sum("total").alias("total_below"))
    )
    return (
        state.join(ancestor_state, "ahead", "left")
        .join(descendant_totals, "node", "left")
        .selectExpr(
            "node",
            "amount",
            "beyond.ahead AS ahead",
            "coalesce(top, beyond.top) AS top",
            "depth + coalesce(beyond.depth, 0) AS depth",
            "least(lowest, beyond.lowest) AS lowest",
            "size_below IS NOT NULL AND beyond.lowest < lowest AS lowered",
            "size + coalesce(size_below, 0) AS size",
            f"cast(total + coalesce(total_below, 0) AS {_TOTAL_TYPE}) AS total",
        )
    )


def _measure_progress(state: DataFrame) -> tuple[int, int]:
    """Count the distinct pointer targets and the unresolved nodes whose ``lowest`` decreased in the last iteration."""
    return tuple(
        state.filter("ahead IS NOT NULL")
        .agg(F.count_distinct("ahead"), F.count_if("lowered"))
        .first()
    )


def _resolve_cycles(state: DataFrame) -> DataFrame:
    """Replace the double-counted totals of nodes on a cycle with totals over all nodes that lead into the cycle."""
    unresolved_nodes = state.join(
        state.selectExpr("node AS ahead", "lowest AS loop"), "ahead"
    )
    cycle_totals = unresolved_nodes.groupBy("loop").agg(
        F.count("*").alias("loop_size"), F.sum("amount").alias("loop_total")
    )
    cycle_nodes = join_aggregate(
        unresolved_nodes.selectExpr("ahead AS node", "loop").distinct(),
        cycle_totals,
        "loop",
    )
    return state.join(cycle_nodes, "node", "left").selectExpr(
        "node",
        "amount",
        "top",
        "if(top IS NULL, NULL, depth) AS depth",
        "coalesce(loop_size, size) AS size",
        "coalesce(loop_total, total) AS total",
    )
