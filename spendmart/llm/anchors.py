"""Hamming-distance similarity join on 64-bit fingerprints, using the anchor points algorithm (Afrati et al., 2014).

Anchors are the codewords of a covering code, so every fingerprint has a home anchor within the covering radius. Each
fingerprint is also replicated to all anchors within that radius plus the distance threshold. By the triangle inequality
these include the home anchor of each of its near-duplicates. Comparing an anchor's home fingerprints (``residents``)
with all candidates replicated to it (``visitors``) therefore finds every matching pair.

A single code over all 64 bits would replicate each fingerprint to thousands of anchors. Instead, the bits are split into
blocks, each with its own covering code. The threshold is divided among the blocks so that every matching pair is within
the threshold of at least one block.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmart.llm.tasks import sizes_to_offsets
from spendmart.operators.components import label_local_components
from spendmart.operators.frames import union_all
from spendmart.storage.scratch import materialize

COVERING_RADIUS = 1

# Skewed anchors are spread across tasks in tiles of about this many home fingerprints by this many candidates.
TILE_SIZE = 2048

_MAX_PENDING_EDGES = 500_000

# Estimated cost of shuffling one fingerprint to one anchor, measured in comparisons within a task.
_COMPARISONS_PER_VISIT = 1000


@dataclass(frozen=True)
class BlockCode:
    """A lengthened Hamming code over ``width`` bits at offset ``shift``, for pairs within ``threshold`` in that block.

    Flipping a bit XORs a word's syndrome with that bit's parity-check column. Every nonzero syndrome equals some
    column, so any word is at most one bit flip away from a codeword.
    """

    shift: int
    width: int
    threshold: int

    @property
    def check_bits(self) -> int:
        return (self.width + 1).bit_length() - 1

    @property
    def columns(self) -> list[int]:
        return [bit % (2**self.check_bits - 1) + 1 for bit in range(self.width)]

    @property
    def anchor_count(self) -> int:
        return 2 ** (self.width - self.check_bits)

    @property
    def mean_visits(self) -> float:
        """The replication factor: the average number of anchors that a word is sent to."""
        ball_volume = sum(
            math.comb(self.width, distance)
            for distance in range(COVERING_RADIUS + self.threshold + 1)
        )
        return ball_volume / 2**self.check_bits

    def flips(self) -> list[list[int]]:
        """Return, per syndrome, the XOR masks that map a word to the codewords it is replicated to, nearest first."""
        columns = self.columns
        masks = [[] for _ in range(2**self.check_bits)]
        for distance in range(COVERING_RADIUS + self.threshold + 1):
            for bits in combinations(range(self.width), distance):
                masks[reduce(xor, (columns[bit] for bit in bits), 0)].append(
                    sum(1 << bit for bit in bits)
                )
        return masks

    def syndrome(self, word: Column) -> Column:
        checks = range(self.check_bits)
        masks = (
            sum(
                1 << bit
                for bit, column in enumerate(self.columns)
                if column >> check & 1
            )
            for check in checks
        )
        return sum(
            F.shiftleft(F.bit_count(word.bitwiseAND(mask)) % 2, check)
            for check, mask in enumerate(masks)
        )

    def visits(self, fingerprints: DataFrame) -> DataFrame:
        """Explode each ``fingerprint`` into one row per ``anchor`` in range, flagging the nearest as ``is_home``."""
        word = F.shiftrightunsigned("fingerprint", self.shift).bitwiseAND(
            2**self.width - 1
        )
        flip_masks = F.from_json(F.lit(str(self.flips())), "array<array<bigint>>")[
            self.syndrome(word)
        ]
        return fingerprints.select(
            "fingerprint", F.posexplode(flip_masks).alias("place", "flip")
        ).select(
            (F.shiftleft(word.bitwiseXOR(F.col("flip")), 6) + self.shift).alias(
                "anchor"
            ),
            "fingerprint",
            (F.col("place") == 0).alias("is_home"),
        )


def build_block_codes(max_distance: int, num_blocks: int) -> list[BlockCode]:
    """Build block codes such that any pair within ``max_distance`` is within the threshold of at least one block."""
    if not 2 <= num_blocks <= 32:
        raise ValueError("Fingerprints are cut into 2 to 32 blocks.")
    block_bits, budgets = (
        np.array_split(np.arange(count), num_blocks) for count in (64, max_distance + 1)
    )
    return [
        BlockCode(int(bits[0]), len(bits), len(budget) - 1)
        for bits, budget in zip(block_bits, budgets)
        if len(budget)
    ]


def choose_block_count(num_fingerprints: int, max_distance: int) -> int:
    """Choose two or three blocks by estimated cost. Two shuffle more data but need far fewer comparisons per anchor."""

    def estimate_cost_per_fingerprint(num_blocks: int) -> float:
        codes = build_block_codes(max_distance, num_blocks)
        return sum(
            code.mean_visits
            * (_COMPARISONS_PER_VISIT + num_fingerprints / code.anchor_count)
            for code in codes
        )

    return min((2, 3), key=estimate_cost_per_fingerprint)


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    num_blocks: int,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return edges ``(a, b)`` between distinct ``fingerprint`` values in the same near-duplicate cluster.

    The edges have the same connected components as the graph of all pairs within ``max_distance``. Each task reduces
    its pairs to a spanning forest, which avoids emitting every pair of a dense cluster.
    """
    assignments_df = union_all(
        code.visits(fingerprints)
        for code in build_block_codes(max_distance, num_blocks)
    )
    return _build_tiles(assignments_df, tile_size).mapInArrow(
        partial(_compute_tile_edges, max_distance=max_distance), "a bigint, b bigint"
    )


def _build_tiles(assignments_df: DataFrame, tile_size: int) -> DataFrame:
    """Build ``residents`` and ``visitors`` arrays per tile. Each home/candidate pair of an anchor is in exactly one tile."""
    grid_sizes_df = assignments_df.groupBy("anchor").agg(
        F.ceil(F.count_if("is_home") / tile_size).alias("height"),
        F.ceil(F.count("*") / tile_size).alias("width"),
    )
    # Nearly all anchors fit in one tile. Materialize the rest so that Spark knows they are few and avoids a shuffle.
    with_grid_df = assignments_df.join(
        materialize(grid_sizes_df.filter("width > 1")), "anchor", "left"
    ).fillna(1, ["height", "width"])
    row = "pmod(xxhash64(fingerprint), height)"
    column = "pmod(xxhash64(fingerprint), width)"
    row_tiles = f"sequence({row} * width, {row} * width + width - 1)"
    column_tiles = f"sequence({column}, height * width - 1, width)"
    exploded_df = with_grid_df.filter("height > 0").withColumn(
        "tile",
        F.explode(
            F.expr(
                f"if(is_home, array_union({row_tiles}, {column_tiles}), {column_tiles})"
            )
        ),
    )
    tiles_df = exploded_df.groupBy("anchor", "tile").agg(
        F.expr(
            f"collect_list(fingerprint) FILTER (WHERE is_home AND tile div width = {row}) AS residents"
        ),
        F.expr(
            f"collect_list(fingerprint) FILTER (WHERE tile % width = {column}) AS visitors"
        ),
    )
    return tiles_df.select("residents", "visitors").filter("size(residents) > 0")


def _compute_tile_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    edge_buffer, num_pending = [], 0
    for tiles in batches:
        for pairs in _find_near_pairs(tiles, max_distance):
            edge_buffer.append(pairs)
            num_pending += len(pairs)
            if num_pending > _MAX_PENDING_EDGES:
                yield _build_spanning_forest(edge_buffer)
                edge_buffer, num_pending = [], 0
    if num_pending:
        yield _build_spanning_forest(edge_buffer)


def _find_near_pairs(tiles: pa.RecordBatch, max_distance: int) -> Iterator[np.ndarray]:
    """Yield fingerprint pairs within ``max_distance``, vectorized across tiles.

    Step n compares each candidate with the n-th home fingerprint of its tile.
    """
    tiles = tiles.take(np.argsort(tiles["residents"].value_lengths().to_numpy()))
    home_fingerprints, candidates = (
        tiles[name].flatten().to_numpy() for name in ("residents", "visitors")
    )
    heights, widths = (
        tiles[name].value_lengths().to_numpy() for name in ("residents", "visitors")
    )
    home_offsets = np.repeat(sizes_to_offsets(heights)[:-1], widths)
    candidate_offsets = sizes_to_offsets(widths)
    for step in range(heights.max(initial=0)):
        active_start = candidate_offsets[np.searchsorted(heights, step, "right")]
        a = home_fingerprints[home_offsets[active_start:] + step]
        b = candidates[active_start:]
        is_match = (a < b) & (np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance)
        if is_match.any():
            yield np.column_stack([a[is_match], b[is_match]])


def _build_spanning_forest(edges: list[np.ndarray]) -> pa.RecordBatch:
    nodes, endpoints = np.unique(np.concatenate(edges).ravel(), return_inverse=True)
    roots = nodes[label_local_components(endpoints[0::2], endpoints[1::2], len(nodes))]
    return pa.record_batch({"a": roots[roots != nodes], "b": nodes[roots != nodes]})
