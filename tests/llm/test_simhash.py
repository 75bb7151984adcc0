import random
from collections import Counter
from functools import reduce
from operator import xor
from statistics import fmean

import pyarrow as pa
import pytest
from hypothesis import example, given, strategies
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from spendmart.llm import queries
from spendmart.llm.anchors import (
    COVERING_RADIUS,
    build_block_codes,
    choose_block_count,
    find_near_duplicate_edges,
)
from spendmart.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    edge_case_text_strategy,
    documents,
    make_edge_case_documents,
    prose,
    split_words,
)
from tests.support import assert_same_rows, column

pytestmark = pytest.mark.usefixtures("side_by_side")


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text: str | None, shingle_size: int = 4) -> int:
    words = split_words(text, lowered=True)
    shingles = [
        words[start : start + shingle_size]
        for start in range(max(len(words) - shingle_size, 0) + 1)
        if words
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return set(components.values())


def all_near_pairs(fingerprints, max_distance: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def expected_groups(rows: list[tuple]) -> list[tuple]:
    hashed_rows = [(id, reference_fingerprint(text)) for id, text in rows]
    fingerprints = {fp for _, fp in hashed_rows}
    components = {
        fp: members
        for members in reference_components(
            fingerprints, all_near_pairs(fingerprints, 4)
        )
        for fp in members
    }
    rows_with_id = [(id, fp) for id, fp in hashed_rows if id is not None]
    component_ids = {
        fp: min(
            (id for id, other_fp in rows_with_id if other_fp in components[fp]),
            default=None,
        )
        for fp in fingerprints
    }
    return [(id, fp, component_ids[fp]) for id, fp in hashed_rows]


@given(
    texts=strategies.lists(edge_case_text_strategy, min_size=1, max_size=5),
    size=strategies.integers(1, 5),
)
@example(texts=EDGE_CASE_TEXTS[1:], size=4)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(texts, size):
    assert compute_fingerprints(pa.array(texts), size).tolist() == [
        signed(reference_fingerprint(text, size)) for text in texts
    ]


@pytest.mark.parametrize("blocks", [2, 3, 4, 7])
@pytest.mark.parametrize("max_distance", [0, 3, 4])
def test_block_codes_satisfy_covering_radius_and_distance_threshold(
    max_distance, blocks
):
    codes = build_block_codes(max_distance, blocks)
    assert sum(code.threshold + 1 for code in codes) > max_distance
    assert all(
        masks[0].bit_count() <= COVERING_RADIUS
        for code in codes
        for masks in code.flips()
    )
    assert all(code.mean_visits == fmean(map(len, code.flips())) for code in codes)


def test_chooses_fewer_blocks_for_billions_of_fingerprints():
    assert [choose_block_count(count, 4) for count in (0, 10**8, 10**10)] == [3, 3, 2]


@pytest.mark.parametrize(
    ("max_distance", "blocks", "tile_size"),
    [(4, 3, 2048), (4, 3, 16), (4, 2, 64), (6, 4, 64)],
)
def test_anchor_edges_yield_same_components_as_brute_force(
    spark, max_distance, blocks, tile_size
):
    rng = random.Random(blocks)

    def flip_random_bits(value: int, distance: int) -> int:
        return reduce(xor, (1 << bit for bit in rng.sample(range(64), distance)), value)

    centres = [rng.getrandbits(64) for _ in range(300)]
    neighbours = [
        flip_random_bits(centre, max_distance + rng.choice([0, 0, 1]))
        for centre in centres
    ]
    dense_cluster = [flip_random_bits(2**64 - 1, rng.randint(0, 6)) for _ in range(400)]
    fingerprints = set(map(signed, [*centres, *neighbours, *dense_cluster]))
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": sorted(fingerprints)})
    )
    edges = (
        find_near_duplicate_edges(fingerprints_df, max_distance, blocks, tile_size)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )

    assert reference_components(
        fingerprints, (edge[:2] for edge in edges)
    ) == reference_components(fingerprints, all_near_pairs(fingerprints, max_distance))
    assert len({(edge.b, edge.task) for edge in edges}) == len(edges)


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_near_duplicate_groups_match_brute_force(spark, rows):
    groups = expected_groups(rows)
    expected = [
        {"doc_id": id, "fingerprint": signed(bits), "component_id": component_id}
        for id, bits, component_id in groups
    ]
    assert_same_rows(find_near_duplicate_groups(documents(spark, rows)), expected)


def test_sample_corpus_groups_match_brute_force(spark, small_dir, small_corpus):
    expected = sorted(
        (id, f"{bits:016x}", component_id)
        for id, bits, component_id in expected_groups(small_corpus)
    )
    assert (
        sorted(map(tuple, queries.simhash_groups(spark, small_dir).collect()))
        == expected
    )


def test_deduplication_keeps_one_document_per_group_and_preserves_columns(spark):
    long_text = prose(1, 3000)
    other_text = prose(2, 80)
    duplicates = [(id, long_text) for id in range(100, 300)] + [
        (7, f"{long_text} more"),
        (8, long_text.upper()),
    ]
    docs_df = documents(
        spark,
        [
            *duplicates,
            (20, other_text),
            (20, other_text),
            (31, None),
            (30, ""),
            (None, prose(3, 80)),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert column(deduplicated_df, "doc_id") == [None, 7, 20, 30]


def test_deduplicates_by_content_despite_duplicate_and_null_ids(spark):
    first, second, third, fourth, fifth = (prose(seed, 80) for seed in range(5))
    duplicate_id_rows = [
        (1, first),
        (2, first),
        (2, second),
        (3, third),
        (3, third.upper()),
        (3, third),
    ]
    null_id_rows = [
        (None, first),
        (None, fourth),
        (None, fourth.upper()),
        (None, fifth),
        (None, fifth),
    ]
    actual = drop_near_duplicates(
        documents(spark, [*duplicate_id_rows, *null_id_rows])
    ).collect()
    expected = [(1, first), (2, second), (3, third), (None, fourth), (None, fifth)]
    assert Counter((row.doc_id, row.text.lower()) for row in actual) == Counter(
        expected
    )
