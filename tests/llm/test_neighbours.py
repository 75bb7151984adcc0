import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spendmart.llm import neighbours, queries
from spendmart.llm.multi_index import Codebooks
from spendmart.storage.scratch import materialize
from tests.llm.support import make_df
from tests.odd_rows import HIGHEST_ID, LOWEST_ID
from tests.support import assert_same_rows, collect_rows

pytestmark = pytest.mark.usefixtures("side_by_side")

VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})


def make_index(spark, rows: list[tuple], **options) -> neighbours.VectorIndex:
    return neighbours.build_index(
        neighbours.filter_valid_vectors(make_df(spark, rows, VECTOR_SCHEMA)), **options
    )


def brute_force_neighbours(rows: list[tuple], query_ids, k: int) -> list[dict]:
    matches = []
    for query_id, query in (row for row in rows if row[0] in query_ids):
        scored = sorted(
            (-math.fsum(a * b for a, b in zip(query, vector)), id)
            for id, vector in rows
            if id != query_id
        )
        for rank, (distance, id) in enumerate(scored[:k], 1):
            matches.append(
                {"query_id": query_id, "rank": rank, "vec_id": id, "score": -distance}
            )
    return matches


def test_traverse_visits_each_cell_once_in_distance_order():
    rng = np.random.default_rng(0)
    codebooks = Codebooks(rng.normal(size=(7, 3)), rng.normal(size=(5, 3)))
    query = rng.normal(size=6)
    distances = -np.add.outer(codebooks.first @ query[:3], codebooks.second @ query[3:])
    assert list(codebooks.traverse(query)) == np.argsort(distances.ravel()).tolist()


def test_probing_all_cells_is_exact_when_duplicate_vectors_span_shards(spark):
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(600, 7)) * rng.uniform(0.2, 3, (600, 1))).astype(
        np.float32
    )
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist(), -300))
    index = make_index(spark, rows, rows_per_cell=8, sample_rows=200)
    assert index.cell_sizes.sum() == 600

    query_df = index.entries.filter("vec_id % 10 = 0")
    matches_df = neighbours.search(
        index,
        query_df,
        k=5,
        probes=index.codebooks.cell_count,
        shard_rows=64,
        task_queries=25,
    )
    assert_same_rows(matches_df, brute_force_neighbours(rows, range(-300, 300, 10), 5))


def test_clustered_vectors_reach_target_recall_with_few_probes(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(40, 16))[rng.integers(40, size=4000)] + 0.3 * rng.normal(
        size=(4000, 16)
    )
    index = make_index(spark, list(enumerate(vectors.tolist())), rows_per_cell=2)
    query_df = index.entries.filter("vec_id % 8 = 0")
    probes = neighbours.estimate_probes_for_recall(index, query_df, k=10, sample=100)
    assert probes < np.count_nonzero(index.cell_sizes) / 5
    assert (
        neighbours.measure_recall(
            index,
            query_df,
            materialize(neighbours.search(index, query_df, 10, probes)),
            10,
        )
        >= 0.9
    )


@pytest.mark.parametrize("count", [0, 1, 4])
def test_excludes_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark, count
):
    valid_rows = [
        (LOWEST_ID, [1.0, 2.0, 3.0]),
        (HIGHEST_ID, [-1.0]),
        (0, [0.0, 0.5, 0.0]),
        (1, [0.0, 0.5, 0.0]),
    ][:count]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf],
    ]
    index = make_index(
        spark,
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0])],
        rows_per_cell=1,
    )
    assert neighbours.estimate_probes_for_recall(index, index.entries, k=20) >= 1
    assert_same_rows(
        neighbours.search(index, index.entries, k=20, probes=1),
        brute_force_neighbours(valid_rows, dict(valid_rows), 20),
    )


def test_sample_search_reaches_90_percent_recall(spark, data_dir):
    table = pq.read_table(data_dir / "sf0.1" / "embeddings.parquet")
    ids = table["vec_id"].to_numpy()
    vectors = np.stack(table["embedding"].to_numpy()).astype(float)
    matches_by_query = defaultdict(dict)
    for match in collect_rows(
        queries.nearest_embeddings(spark, str(data_dir / "sf0.1"))
    ):
        matches_by_query[match["query_id"]][match["vec_id"]] = match["score"]
    assert matches_by_query.keys() == set(ids[ids % 20 == 0])

    hits = 0
    for query_id, matches in matches_by_query.items():
        scores = {
            id: score
            for id, score in zip(ids, vectors @ vectors[ids == query_id][0])
            if id != query_id
        }
        assert len(matches) == 20 and matches == pytest.approx(
            {id: scores[id] for id in matches}, abs=1e-14
        )
        hits += len(matches.keys() & sorted(scores, key=scores.get)[-20:])
    assert hits >= 0.9 * 20 * len(matches_by_query)
