"""Helpers for running vectorized Arrow and NumPy code on Spark partitions in size-limited batches."""

import gc
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Intermediate arrays take about 20 times as much memory as the input text.
SLICE_BYTES = 2 << 20


def text_or_empty(text_column: str) -> Column:
    return F.coalesce(F.col(text_column).cast("string"), F.lit(""))


def select_id_and_text(
    docs: DataFrame, id_column: str, text_column: str, *extra_columns: Column
) -> DataFrame:
    """Select only ``doc_id``, a non-null ``text`` and ``extra_columns``, to avoid conflicts with other input columns."""
    doc_id = F.col(id_column).cast("bigint").alias("doc_id")
    return docs.select(doc_id, text_or_empty(text_column).alias("text"), *extra_columns)


def map_texts(
    texts: DataFrame, func: Callable[[pa.Array], Sequence], output_types: dict[str, str]
) -> DataFrame:
    """Replace the ``text`` column with the arrays ``func`` computes from it, named and typed by ``output_types``."""
    passthrough_types = {name: dtype for name, dtype in texts.dtypes if name != "text"}

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield pa.record_batch(
                [*(batch[name] for name in passthrough_types), *func(batch["text"])],
                [*passthrough_types, *output_types],
            )

    return texts.mapInArrow(
        map_partition,
        ", ".join(
            f"{name} {dtype}"
            for name, dtype in (passthrough_types | output_types).items()
        ),
    )


def split_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_bytes`` in ``column``. An oversized value gets its own slice."""
    for batch in batches:
        for start, end in iter_chunk_bounds(
            pc.binary_length(batch[column]).to_numpy(), max_bytes
        ):
            yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int, max_rows: int = 10_000
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches as long as the result stays within both ``max_bytes`` and ``max_rows``."""
    buffered, num_bytes, num_rows = [], 0, 0
    for batch in batches:
        if buffered and (
            num_bytes + batch.nbytes > max_bytes or num_rows + len(batch) > max_rows
        ):
            yield pa.concat_batches(buffered)
            buffered, num_bytes, num_rows = [], 0, 0
        buffered.append(batch)
        num_bytes = num_bytes + batch.nbytes
        num_rows = num_rows + len(batch)
    if buffered:
        yield pa.concat_batches(buffered)


def iter_chunk_bounds(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield (start, end) of consecutive chunks totalling at most ``max_size``. An oversized item gets its own chunk."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, end
        start = end


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[..., T], *args
) -> Callable[[], T]:
    """Return a getter that builds ``factory(*args)`` once per Python worker. ``args`` must be small enough to broadcast."""
    broadcast = spark.sparkContext.broadcast({"data": args})

    def get_or_create():
        cache = broadcast.value
        if "built" not in cache:
            # Objects that an earlier job built in this worker may not have been garbage collected yet.
            gc.collect()
            cache["built"] = factory(*cache["data"])
        return cache["built"]

    return get_or_create


def bounded_sample(
    df: DataFrame, key: Column, sample_size: int, total_rows: int
) -> pa.Table:
    """Sample at most ``sample_size`` rows by the hash of ``key``, so the result doesn't depend on partitioning."""
    key_hash = F.pmod(F.xxhash64(key), F.lit(1 << 53))
    # Pre-filter by hash, since every task would otherwise send its own top ``sample_size`` rows.
    candidates = df.filter(
        key_hash <= (1 << 53) * min(1.0, (1.1 * sample_size + 100) / max(total_rows, 1))
    )
    return candidates.orderBy(key_hash, *df.columns).limit(sample_size).toArrow()


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert the sizes of contiguous items to their start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each pair from ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` between each pair of consecutive offsets. The last offset must be ``len(values)``."""
    is_nonempty = offsets[:-1] < offsets[1:]
    sums = np.zeros(
        len(is_nonempty), np.float64 if values.dtype.kind == "f" else np.int64
    )
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums
