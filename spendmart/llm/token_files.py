"""Binary shard files for a tokenized corpus, with random access to any range of token ids.

A shard stores its documents' concatenated token ids in the block format of :mod:`spendmart.llm.patched_blocks`. The
blocks are followed by a footer of little-endian 64-bit integers and, finally, by ``MAGIC``::

    block index     the byte offset of each block, and the end offset of the last
    document index  each document's doc_id; its null flag; its token offset, and the end offset of the last
    counts          the number of blocks and the number of documents

The Parquet table ``manifest`` lists the shards, each with its starting token offset in the corpus. Every task attempt
writes its own files and only successful attempts are recorded in the manifest, so a lost executor can leave an orphaned
file behind, but never causes missing or duplicate data.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmart.llm.patched_blocks import BLOCK_SIZE, decode_blocks, encode_blocks
from spendmart.llm.tasks import (
    select_id_and_text,
    sizes_to_offsets,
    iter_chunk_bounds,
    split_batches,
)
from spendmart.llm.tokenizer import broadcast_encoder
from spendmart.operators.ordered import running_sum, with_window_measures
from spendmart.storage.files import Folder
from spendmart.storage.scratch import materialize

MAGIC = b"PFORIDS1"

_SHARD_SCHEMA = "file string, first_doc_id bigint, last_doc_id bigint, n_docs bigint, n_tokens bigint, n_bytes bigint"
_IDS_PER_READ = 1 << 19

# Spark collects a sample of the keys to compute range bounds, so the keys include only a text prefix of this length.
_RANGE_BOUND_CHARACTERS = 32

# A batch of documents: their doc_ids, their concatenated token ids, and each document's offset into those ids.
EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 0,
    percentile: float = 90.0,
    shard_tokens: int = 1 << 27,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Write each document's token ids, followed by ``end_id``, in ascending doc_id order and return the manifest.

    ``folder`` must be new or empty, and on a file system that Arrow can access from every executor. Each block's bit
    width fits ``percentile`` percent of its ids. A shard is closed at the end of its partition, or soon after it reaches
    ``shard_tokens`` ids.

    An empty text is encoded as just ``end_id``. Null doc_ids sort first, and ties on doc_id are ordered by text.
    """
    spark = docs.sparkSession
    target = Folder(spark, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty.")
    target.create()
    get_encoder = broadcast_encoder(spark, tokenizer_path, end_id)
    uri = target.uri

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        encoded_batches = (
            (batch["doc_id"], *get_encoder().encode(batch["text"]))
            for batch in split_batches(batches)
        )
        for shard_index, first_batch in enumerate(encoded_batches):
            name = f"shard-{TaskContext.get().partitionId():08d}-{shard_index:06d}-{uuid.uuid4().hex[:12]}.pfor"
            with fs.open_output_stream(f"{path}/{name}") as stream:
                stats = write_shard(
                    stream,
                    chain([first_batch], encoded_batches),
                    percentile,
                    shard_tokens,
                )
            yield pa.record_batch(
                {"file": [name]}
                | {key: pa.array([value], pa.int64()) for key, value in stats.items()}
            )

    texts = select_id_and_text(docs, id_column, text_column)
    # Include a text prefix in the partition key so that skew from null or duplicate ids is spread across tasks.
    partitioned = texts.repartitionByRange(
        "doc_id", F.left("text", F.lit(_RANGE_BOUND_CHARACTERS))
    )
    ordered = partitioned.sortWithinPartitions("doc_id", "text")
    shards = materialize(ordered.mapInArrow(write_shards, _SHARD_SCHEMA))
    shards_with_offsets = with_window_measures(
        shards, [], ["file"], end=running_sum("n_tokens")
    )
    shards_with_offsets.withColumn("start", F.col("end") - F.col("n_tokens")).drop(
        "end"
    ).write.parquet(f"{target.path}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest: one row per shard with its ``file``, doc_id range, sizes and ``start`` offset in the corpus."""
    return spark.read.schema(f"{_SHARD_SCHEMA}, start bigint").parquet(
        f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the corpus, and ``token_ids`` as little-endian uint32 bytes."""
    manifest = read_manifest(spark, folder)
    uri = Folder(spark, folder).uri

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{path}/{entry['file']}") as file:
                yield from ShardReader(file).documents(entry["start"])

    partitioned_shards = manifest.select("file", "start").repartitionByRange(
        max(manifest.count(), 1), "start"
    )
    return partitioned_shards.mapInArrow(
        read_shards, "doc_id bigint, start bigint, token_ids binary"
    )


def write_shard(
    stream: pa.NativeFile,
    batches: Iterable[EncodedBatch],
    percentile: float,
    enough: int,
) -> dict[str, int]:
    """Write ``batches`` until they run out or the shard has at least ``enough`` ids, and return its manifest stats."""
    doc_ids, lengths, block_sizes, remainder, num_tokens = (
        [],
        [],
        [],
        np.empty(0, np.uint32),
        0,
    )

    def write_blocks(ids: np.ndarray) -> None:
        if len(ids):
            data, sizes = encode_blocks(ids, percentile)
            stream.write(data)
            block_sizes.append(sizes)

    for batch_doc_ids, ids, offsets in batches:
        doc_ids.append(batch_doc_ids)
        lengths.append(np.diff(offsets))
        num_tokens += len(ids)
        ids = np.concatenate([remainder, ids])
        full_blocks, remainder = np.split(ids, [len(ids) - len(ids) % BLOCK_SIZE])
        write_blocks(full_blocks)
        if num_tokens >= enough:
            break
    write_blocks(remainder)

    doc_ids, block_sizes = pa.concat_arrays(doc_ids), np.concatenate(block_sizes)
    document_index = (
        doc_ids.fill_null(0),
        doc_ids.is_null(),
        sizes_to_offsets(np.concatenate(lengths)),
    )
    for section in (
        sizes_to_offsets(block_sizes),
        *document_index,
        [len(block_sizes), len(doc_ids)],
    ):
        stream.write(np.asarray(section).astype("<i8").tobytes())
    stream.write(MAGIC)
    doc_id_range = {
        "first_doc_id": doc_ids[0].as_py(),
        "last_doc_id": doc_ids[-1].as_py(),
    }
    return doc_id_range | {
        "n_docs": len(doc_ids),
        "n_tokens": num_tokens,
        "n_bytes": stream.tell(),
    }


class ShardReader:
    """Random-access reader for an open shard file. Only the indexes are held in memory."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        counts_start = file.size() - 16 - len(MAGIC)
        if counts_start < 0 or file.read_at(len(MAGIC), counts_start + 16) != MAGIC:
            raise ValueError("This is not a complete shard of token ids.")
        num_blocks, num_docs = np.frombuffer(file.read_at(16, counts_start), "<i8")
        section_offsets = sizes_to_offsets(
            [num_blocks + 1, num_docs, num_docs, num_docs + 1]
        )
        indexes = np.frombuffer(
            file.read_at(
                8 * section_offsets[-1], counts_start - 8 * section_offsets[-1]
            ),
            "<i8",
        )
        self._block_starts, doc_ids, is_null, self.offsets = np.split(
            indexes, section_offsets[1:-1]
        )
        self.doc_ids = pa.array(doc_ids, mask=is_null.astype(bool))

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at shard positions ``[start, end)``, reading only the blocks that contain them."""
        if not 0 <= start < end <= self.offsets[-1]:
            raise IndexError(f"The shard has no ids from {start} to {end}.")
        bounds = self._block_starts[start // BLOCK_SIZE : (end - 1) // BLOCK_SIZE + 2]
        data = np.frombuffer(
            self._file.read_at(bounds[-1] - bounds[0], bounds[0]), np.uint8
        )
        return decode_blocks(data, bounds[:-1] - bounds[0])[start % BLOCK_SIZE :][
            : end - start
        ]

    def documents(self, shard_start: int) -> Iterator[pa.RecordBatch]:
        for start_doc, end_doc in iter_chunk_bounds(
            np.diff(self.offsets), _IDS_PER_READ
        ):
            offsets = self.offsets[start_doc : end_doc + 1]
            buffers = (4 * (offsets - offsets[0])).astype(np.int32), self.ids(
                offsets[0], offsets[-1]
            ).astype("<u4")
            token_ids = pa.Array.from_buffers(
                pa.binary(), end_doc - start_doc, [None, *map(pa.py_buffer, buffers)]
            )
            starts = shard_start + offsets[:-1]
            yield pa.record_batch(
                {
                    "doc_id": self.doc_ids[start_doc:end_doc],
                    "start": starts,
                    "token_ids": token_ids,
                }
            )
