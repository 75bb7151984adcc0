"""Approximate nearest neighbour search by inner product, using a distributed inverted multi-index.

Consecutive cells are grouped into shards of roughly equal size, and an oversized cell spans several shards. Each query
is routed to the shards of the cells it probes, where candidates are reranked using the original vectors. The number of
probes needed depends on the data, so it is calibrated against brute-force results for a sample of the queries.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendmart.llm.multi_index import Codebooks
from spendmart.llm.tasks import bounded_sample, sizes_to_offsets, concat_ranges
from spendmart.operators.frames import join_aggregate
from spendmart.storage.scratch import materialize

_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"
_QUERIES_PER_BLOCK = 128


@dataclass(frozen=True)
class VectorIndex:
    """Inverted multi-index over a set of vectors.

    ``entries`` holds every vector with its ``vec_id`` and ``cell``. The other fields grow only with the cell count.
    """

    entries: DataFrame
    codebooks: Codebooks
    cell_sizes: np.ndarray


def filter_valid_vectors(
    df: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for the searchable rows, in the schema this module expects.

    Drops rows with a null id, and vectors that are null, all zeros, or contain a null or non-finite component.
    """
    vectors = df.select(
        F.col(id_column).cast("bigint").alias("vec_id"),
        F.col(vector_column).alias("vector"),
    )
    is_finite = F.forall("vector", lambda component: F.abs(component) < math.inf)
    return vectors.filter(
        F.isnotnull("vec_id")
        & is_finite
        & F.exists("vector", lambda component: component != 0)
    )


def build_index(
    vectors: DataFrame,
    rows_per_cell: int = 32,
    max_centroids: int = 1024,
    sample_rows: int = 32_768,
) -> VectorIndex:
    """Index all ``vectors``, fitting the codebooks on at most ``sample_rows`` of them.

    The centroid count for each of the two subspaces targets about ``rows_per_cell`` rows per cell, capped at
    ``max_centroids``. Shorter vectors are treated as zero-padded.
    """
    row_count, max_dimensions = vectors.agg(
        F.count("*"), F.max(F.size("vector"))
    ).first()
    sample = bounded_sample(vectors, F.col("vec_id"), sample_rows, row_count)["vector"]
    points = (
        _to_padded_matrix(sample, max_dimensions + max_dimensions % 2)
        if row_count
        else np.zeros((1, 2))
    )
    codebooks = Codebooks.fit(
        points, min(math.isqrt(row_count // rows_per_cell) + 1, max_centroids)
    )

    @F.arrow_udf("int")
    def assign_cells(batch: pa.Array) -> pa.Array:
        return pa.array(
            codebooks.cells_of(_to_padded_matrix(batch, codebooks.dimensions))
        )

    entries = materialize(vectors.withColumn("cell", assign_cells("vector")))
    cell_counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(codebooks.cell_count, np.int64)
    cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return VectorIndex(entries, codebooks, cell_sizes)


def estimate_probes_for_recall(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.96,
    sample: int = 256,
) -> int:
    """Estimate how many non-empty cells to probe to reach the target ``recall``, using a ``sample`` of the queries."""
    query_sample = bounded_sample(queries, F.col("vec_id"), sample, queries.count())
    ground_truth = (
        _find_exact_neighbours(index, query_sample, k)
        .select("query_id", "cell")
        .toArrow()
    )
    query_ids = ground_truth["query_id"].to_numpy()
    cells = ground_truth["cell"].to_numpy()
    depths = [1]
    # Deduplicate query vectors so that many copies of an easy query don't bias the estimate downwards.
    vectors, first_indices = np.unique(
        _to_padded_matrix(query_sample["vector"], index.codebooks.dimensions),
        axis=0,
        return_index=True,
    )
    for query_id, vector in zip(
        query_sample["vec_id"].to_numpy()[first_indices], vectors
    ):
        remaining_by_cell = Counter(cells[query_ids == query_id].tolist())
        non_empty_cells = (
            cell for cell in index.codebooks.traverse(vector) if index.cell_sizes[cell]
        )
        for depth, cell in enumerate(non_empty_cells, 1):
            depths += [depth] * remaining_by_cell.pop(cell, 0)
            if not remaining_by_cell:
                break
    return int(np.quantile(depths, recall, method="higher"))


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    probes: int,
    shard_rows: int = 16_384,
    task_queries: int = 4096,
) -> DataFrame:
    """Find each query's ``k`` nearest entries in ``probes`` non-empty cells, probing more if they hold too few.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score`` (the double-precision inner product). Ties go to
    the lower id. Entries with the query's own id are excluded. Duplicate entries count separately, and queries with the
    same id share one ranking. A task processes about ``shard_rows`` entries and ``task_queries`` queries at a time.
    """
    codebooks = index.codebooks
    cell_sizes = index.cell_sizes
    cell_starts = sizes_to_offsets(cell_sizes)[:-1]

    @F.arrow_udf("bigint")
    def assign_shards(cells: pa.Array, id_hashes: pa.Array) -> pa.Array:
        return pa.array(
            (
                cell_starts[cells.to_numpy()]
                + id_hashes.to_numpy() % cell_sizes[cells.to_numpy()]
            )
            // shard_rows
        )

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _QUERIES_PER_BLOCK):
                block = batch.slice(offset, _QUERIES_PER_BLOCK)
                vectors = _to_padded_matrix(block["vector"], codebooks.dimensions)
                probe_cells = [
                    _select_probe_cells(
                        codebooks.traverse(vector), cell_sizes, probes, k + 1
                    )
                    for vector in vectors
                ]
                yield _build_shard_requests(
                    block, probe_cells, cell_starts, cell_sizes, shard_rows
                )

    def rerank(entries: pa.Table, requests: pa.Table) -> pa.Table:
        return _rerank(entries, requests, codebooks.dimensions, k)

    request_schema = f"vec_id bigint, vector {dict(queries.dtypes)['vector']}, shard bigint, cells array<int>"
    requests = materialize(
        queries.select("vec_id", "vector").mapInArrow(route_queries, request_schema)
    )
    salt_counts = requests.groupBy("shard").agg(
        F.ceil(F.count("*") / task_queries).alias("lanes")
    )
    entries = index.entries.withColumn(
        "shard", assign_shards("cell", F.xxhash64("vec_id"))
    )
    replicated_entries = join_aggregate(entries, salt_counts, "shard").withColumn(
        "lane", F.expr("explode(sequence(0L, lanes - 1))")
    )
    salted_requests = join_aggregate(requests, salt_counts, "shard").withColumn(
        "lane", F.expr("pmod(xxhash64(vec_id), lanes)")
    )
    entry_groups, request_groups = (
        df.drop("lanes").groupBy("shard", "lane")
        for df in (replicated_entries, salted_requests)
    )
    return _select_top_k(
        entry_groups.cogroup(request_groups).applyInArrow(rerank, _MATCH_SCHEMA), k
    ).select("query_id", "rank", "vec_id", "score")


def measure_recall(
    index: VectorIndex,
    queries: DataFrame,
    matches: DataFrame,
    k: int,
    sample: int = 256,
) -> float:
    """Measure recall@k of ``matches`` on a different query ``sample`` from the one used to estimate the probes."""
    query_sample = bounded_sample(
        queries, F.bitwise_not("vec_id"), sample, queries.count()
    )
    ground_truth = materialize(_find_exact_neighbours(index, query_sample, k))
    expected_count = ground_truth.count()
    return (
        matches.join(ground_truth, ["query_id", "vec_id"], "left_semi").count()
        / expected_count
        if expected_count
        else 1.0
    )


def _find_exact_neighbours(
    index: VectorIndex, query_sample: pa.Table, k: int
) -> DataFrame:
    """Run a single-pass brute-force search for a bounded set of queries. Each match includes its ``cell``."""
    dimensions = index.codebooks.dimensions
    query_ids = query_sample["vec_id"].to_numpy()
    queries = _to_padded_matrix(query_sample["vector"], dimensions)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in batches:
            ids = entries["vec_id"].to_numpy()
            vectors = _to_padded_matrix(entries["vector"], dimensions)
            query_idx, entry_idx, top_scores = _rescore_top_k(
                queries @ vectors.T, query_ids, queries, ids, vectors, k
            )
            columns = [
                query_ids[query_idx],
                ids[entry_idx],
                top_scores,
                entries["cell"].take(entry_idx),
            ]
            yield pa.record_batch(columns, ["query_id", "vec_id", "score", "cell"])

    return _select_top_k(
        index.entries.mapInArrow(scan, f"{_MATCH_SCHEMA}, cell int"), k
    )


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    # Spark also applies the row_number limit before the shuffle, so each task shuffles at most k rows per query.
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return matches.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def _select_probe_cells(
    ranked_cells: Iterator[int], cell_sizes: np.ndarray, probes: int, min_entries: int
) -> np.ndarray:
    cells = []
    entry_count = 0
    sizes_view = memoryview(cell_sizes)
    for cell in ranked_cells:
        if sizes_view[cell]:
            cells.append(cell)
            entry_count += sizes_view[cell]
            if len(cells) >= probes and entry_count >= min_entries:
                break
    return np.sort(np.array(cells, np.int32))


def _build_shard_requests(
    queries: pa.RecordBatch,
    probe_cells: list[np.ndarray],
    cell_starts: np.ndarray,
    cell_sizes: np.ndarray,
    shard_rows: int,
) -> pa.RecordBatch:
    """Build one request per query and target ``shard``, listing the ``cells`` to probe in that shard."""
    cell_ids = np.concatenate(probe_cells)
    query_idx = np.repeat(
        np.arange(len(probe_cells)), [len(cells) for cells in probe_cells]
    )
    first_shard = cell_starts[cell_ids] // shard_rows
    shard_counts = (
        (cell_starts[cell_ids] + cell_sizes[cell_ids] - 1) // shard_rows
        - first_shard
        + 1
    )
    shard_ids = concat_ranges(first_shard, shard_counts)
    cell_ids = np.repeat(cell_ids, shard_counts)
    query_idx = np.repeat(query_idx, shard_counts)
    request_starts = np.flatnonzero(
        np.diff(query_idx, prepend=-1) | np.diff(shard_ids, prepend=-1)
    )
    cells = pa.ListArray.from_arrays(np.append(request_starts, len(cell_ids)), cell_ids)
    return (
        queries.take(query_idx[request_starts])
        .append_column("shard", pa.array(shard_ids[request_starts]))
        .append_column("cells", cells)
    )


def _rerank(entries: pa.Table, requests: pa.Table, dimensions: int, k: int) -> pa.Table:
    """Return one shard's top ``k`` entries for each request, considering only the cells that request probes."""
    entries = entries.sort_by([("cell", "ascending"), ("vec_id", "ascending")])
    vectors = _to_padded_matrix(entries["vector"], dimensions)
    is_candidate = _count_preceding_duplicates(vectors) <= k
    ids = entries["vec_id"].to_numpy()[is_candidate]
    cells = entries["cell"].to_numpy()[is_candidate]
    vectors = vectors[is_candidate]
    non_empty_cells, cell_starts = np.unique(cells, return_index=True)

    matches = [pa.table({"query_id": ids[:0], "vec_id": ids[:0], "score": np.empty(0)})]
    for block in requests.to_batches(_QUERIES_PER_BLOCK) if len(ids) else ():
        query_ids = block["vec_id"].to_numpy()
        queries = _to_padded_matrix(block["vector"], dimensions)
        is_probed = np.stack(
            [
                np.isin(non_empty_cells, probe_cells)
                for probe_cells in block["cells"].to_numpy(zero_copy_only=False)
            ]
        )
        scores = np.full((len(queries), len(ids)), -np.inf)
        for query_mask, start, end in zip(
            is_probed.T, cell_starts, [*cell_starts[1:], len(ids)]
        ):
            scores[query_mask, start:end] = queries[query_mask] @ vectors[start:end].T
        query_idx, entry_idx, top_scores = _rescore_top_k(
            scores, query_ids, queries, ids, vectors, k
        )
        matches.append(
            pa.table(
                {
                    "query_id": query_ids[query_idx],
                    "vec_id": ids[entry_idx],
                    "score": top_scores,
                }
            )
        )
    return pa.concat_tables(matches)


def _count_preceding_duplicates(vectors: np.ndarray) -> np.ndarray:
    """Count the identical vectors that precede each vector.

    Earlier duplicates always rank higher in a tie, and at most one of them can be the query itself.
    """
    row_bytes = vectors.view(f"V{vectors.itemsize * vectors.shape[1]}").ravel()
    group_ids = np.unique(row_bytes, return_inverse=True)[1]
    order = np.argsort(group_ids, kind="stable")
    duplicate_counts = np.empty(len(vectors), np.int64)
    duplicate_counts[order] = _positions_within_runs(group_ids[order])
    return duplicate_counts


def _rescore_top_k(
    scores: np.ndarray,
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices, column indices and exact scores of the top ``k`` in each row of ``scores``.

    Floating-point rounding in a matrix product depends on its shape. Scores above or within tolerance of the k-th best
    are therefore recomputed component by component, so identical vectors get identical scores in every task.
    """
    scores[query_ids[:, None] == ids] = -np.inf
    kth_idx = max(len(ids) - k, 0)
    tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
    threshold = np.partition(scores, kth_idx, axis=1)[:, kth_idx] - tolerance
    query_idx, entry_idx = np.nonzero(
        scores >= np.maximum(threshold, np.finfo(float).min)[:, None]
    )
    exact_scores = np.zeros(len(query_idx))
    for component in range(vectors.shape[1]):
        exact_scores += queries[query_idx, component] * vectors[entry_idx, component]
    order = np.lexsort((ids[entry_idx], -exact_scores, query_idx))
    top_k = order[_positions_within_runs(query_idx[order]) < k]
    return query_idx[top_k], entry_idx[top_k], exact_scores[top_k]


def _positions_within_runs(sorted_values: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)


def _to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded or truncated to ``dimensions``.

    Truncation is safe because the extra components would only be multiplied by zeros.
    """
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimensions]
