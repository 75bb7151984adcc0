"""Greedy set cover: select a small set of holders that together cover every item.

A holder identifies a candidate set, and an offer is one ``(item, holder)`` membership row.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmart.operators.frames import join_aggregate, union_all
from spendmart.operators.ordered import (
    lead_value,
    find_hot_groups,
    lag_value,
    with_window_measures,
)
from spendmart.storage.scratch import materialize, release

OFFERS_PER_TASK = 200_000

# Priorities are (-uncovered item count, holder id), lowest first, so this sentinel sorts after every real priority.
_SENTINEL_PRIORITY = (0, 0)


def greedy_set_cover(
    offers: DataFrame, offers_per_task: int = OFFERS_PER_TASK
) -> DataFrame:
    """Select holders from distinct ``(item, holder)`` rows so that every item is covered and no holder is redundant.

    The greedy algorithm selects the holder with the most uncovered items, breaking ties by lowest id. Holders made
    redundant by later selections are then pruned. A holder that outranks every holder it shares an item with is always
    selected, so each iteration selects all of those at once. Partitioning affects the number of iterations but not the
    result: a dependency chain of holders advances by about ``offers_per_task`` offers per iteration.
    """
    hot_items = find_hot_groups(offers, ["item"])
    selections = [offers.select("holder").limit(0)]
    uncovered_offers = offers.select("item", "holder")
    while uncovered_count := uncovered_offers.count():
        ranked_offers = materialize(
            _with_adjacent_priorities(uncovered_offers, hot_items)
        )
        partitioned_offers = ranked_offers.repartitionByRange(
            math.ceil(uncovered_count / offers_per_task), "holder", "item"
        )
        # A holder that spans partitions is never selected locally, so also find top-ranked holders by aggregation.
        top_holders = (
            ranked_offers.groupBy("holder")
            .agg(F.count("ahead").alias("rivals"))
            .filter("rivals = 0")
            .select("holder")
        )
        selections.append(
            materialize(
                top_holders.union(
                    partitioned_offers.mapInArrow(_run_local_greedy, "holder bigint")
                ).distinct()
            )
        )
        prev_offers = uncovered_offers
        uncovered_offers = materialize(
            _filter_uncovered_offers(uncovered_offers, selections[-1])
        )
        release(ranked_offers, prev_offers)
    return _prune_redundant_holders(offers, union_all(selections))


def _with_adjacent_priorities(offers: DataFrame, hot_items: list[int]) -> DataFrame:
    """Add the holder's priority (``turn``) and the item's previous (``ahead``) and next (``behind``) priorities."""
    priorities = offers.groupBy("holder").agg(
        F.struct((-F.count("*")).alias("lead"), "holder").alias("turn")
    )
    measures = {"ahead": lag_value("turn"), "behind": lead_value("turn")}
    return with_window_measures(
        join_aggregate(offers, priorities, "holder"),
        ["item"],
        ["turn"],
        hot_items,
        **measures,
    )


def _run_local_greedy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Greedily select holders fully contained in this partition, deferring any that other partitions could affect."""
    items_by_priority = defaultdict(set)
    priorities_by_item = defaultdict(set)
    for offer in (row for batch in batches for row in batch.to_pylist()):
        priorities = [
            (priority["lead"], priority["holder"])
            for priority in (offer["turn"], offer["ahead"], offer["behind"])
            if priority
        ]
        items_by_priority[priorities[0]].add(offer["item"])
        priorities_by_item[offer["item"]].update(priorities)
    local_holders = {
        priority: items
        for priority, items in items_by_priority.items()
        if len(items) == -priority[0]
    }
    min_unresolved = {
        item: min(priorities.difference(local_holders), default=_SENTINEL_PRIORITY)
        for item, priorities in priorities_by_item.items()
    }

    heap = sorted(local_holders.items())
    covered_items = set()
    selected_holders = []
    while heap:
        priority, items = heapq.heappop(heap)
        if not items.isdisjoint(covered_items):
            if items := items - covered_items:
                heapq.heappush(heap, ((-len(items), priority[1]), items))
        elif all(priority < min_unresolved[item] for item in items):
            selected_holders.append(priority[1])
            covered_items |= items
        else:
            min_unresolved |= {
                item: min(priority, min_unresolved[item]) for item in items
            }
    yield pa.record_batch({"holder": pa.array(selected_holders, pa.int64())})


def _find_essential_holders(offers: DataFrame) -> DataFrame:
    holder_counts = offers.groupBy("item").agg(
        F.count("*").alias("holders"), F.min("holder").alias("holder")
    )
    return holder_counts.filter("holders = 1").select("holder").distinct()


def _filter_uncovered_offers(
    offers: DataFrame, selected_holders: DataFrame
) -> DataFrame:
    covered_items = (
        offers.join(selected_holders, "holder", "left_semi").select("item").distinct()
    )
    return join_aggregate(offers, covered_items, "item", "left_anti")


def _prune_redundant_holders(
    offers: DataFrame, selected_holders: DataFrame
) -> DataFrame:
    """Keep one selected holder per item, preferring essential holders, and repeat until none is redundant."""
    while True:
        selected_offers = offers.join(selected_holders, "holder", "left_semi")
        redundant_holders = materialize(
            selected_holders.join(
                _find_essential_holders(selected_offers), "holder", "left_anti"
            )
        )
        if redundant_holders.isEmpty():
            return selected_holders
        flagged_offers = selected_offers.join(
            redundant_holders.withColumn("is_spare", F.lit(True)), "holder", "left"
        )
        preferred_holder = F.expr(
            "max_by(holder, struct(is_spare IS NULL, xxhash64(holder))) AS holder"
        )
        selected_holders = materialize(
            flagged_offers.groupBy("item")
            .agg(preferred_holder)
            .select("holder")
            .distinct()
        )
