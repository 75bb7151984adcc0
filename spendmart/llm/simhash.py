"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from spendmart.llm.anchors import choose_block_count, find_near_duplicate_edges
from spendmart.llm.tasks import (
    select_id_and_text,
    map_texts,
    sizes_to_offsets,
    concat_ranges,
    text_or_empty,
)
from spendmart.llm.words import split_lowercase_words
from spendmart.operators.components import connected_components
from spendmart.operators.frames import join_aggregate
from spendmart.storage.scratch import materialize

HASH_SEED = 42


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    num_blocks: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id`` (its connected component's minimum id).

    Documents are connected if the Hamming distance between their fingerprints is at most ``max_distance``. Only distinct
    fingerprints are searched, so exact duplicates add no search cost. ``num_blocks`` doesn't affect the result: three
    blocks assign a fingerprint to about 30 anchors, and two to 180 anchors with far fewer fingerprints each. It defaults
    to the cheaper option for the number of fingerprints.

    Texts without words have fingerprint 0, which is matched like any other. Duplicate rows are preserved in the result.
    Null ids are ignored when taking the minimum, so ``component_id`` is null only if every id in the group is null.
    """
    fingerprints = _materialize_fingerprints(
        select_id_and_text(docs, id_column, text_column), shingle_words
    )
    grouped = _with_component_min_key(fingerprints, "doc_id", max_distance, num_blocks)
    return grouped.selectExpr("doc_id", "fingerprint", "lowest AS component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    num_blocks: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per group from :func:`find_near_duplicate_groups`, keeping all columns.

    The row with the lowest id is kept, with null ids ordered last. Rows that share an id are distinguished by a hash of
    their text, which is also the tiebreaker. Rows with the same id and text are kept at most once.
    """
    doc_id = docs[id_column].cast("bigint")
    text_hash = F.xxhash64(docs[text_column])
    row_key = F.struct(
        doc_id.isNull().alias("lacks_id"),
        doc_id.alias("id"),
        text_hash.alias("text_hash"),
    )
    fingerprints = _materialize_fingerprints(
        docs.select(row_key, text_or_empty(text_column)).toDF("identity", "text"),
        shingle_words,
    )
    key_stats = (
        _with_component_min_key(fingerprints, "identity", max_distance, num_blocks)
        .groupBy("identity")
        .agg(
            F.expr("bool_or(identity = lowest) AS stays"), F.count("*").alias("repeats")
        )
    )

    # Materialize both key sets so Spark knows their sizes and can broadcast small ones instead of shuffling the text.
    duplicate_keys = materialize(key_stats.filter("NOT stays OR repeats > 1"))
    retained_duplicate_keys = materialize(duplicate_keys.filter("stays"))
    unique_rows = docs.join(
        duplicate_keys, row_key == duplicate_keys["identity"], "left_anti"
    )
    duplicate_rows = docs.join(
        retained_duplicate_keys,
        row_key == retained_duplicate_keys["identity"],
        "left_semi",
    )
    return unique_rows.union(duplicate_rows.dropDuplicates([id_column, text_column]))


def _materialize_fingerprints(texts: DataFrame, shingle_words: int) -> DataFrame:
    return materialize(
        map_texts(
            texts,
            lambda batch: [compute_fingerprints(batch, shingle_words)],
            {"fingerprint": "bigint"},
        )
    )


def _with_component_min_key(
    fingerprints: DataFrame, key_column: str, max_distance: int, num_blocks: int | None
) -> DataFrame:
    """Add ``lowest``, the minimum ``key_column`` value in the connected component of each row's ``fingerprint``."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(key_column).alias("lowest"))
    )
    edges = find_near_duplicate_edges(
        distinct,
        max_distance,
        num_blocks or choose_block_count(distinct.count(), max_distance),
    )
    components = connected_components(edges).toDF("fingerprint", "component")
    vertices = materialize(distinct.join(components, "fingerprint", "left"))
    connected = vertices.filter("component IS NOT NULL")
    isolated = vertices.filter("component IS NULL")
    min_keys = connected.groupBy("component").agg(F.min("lowest").alias("lowest"))
    groups = join_aggregate(
        connected.drop("lowest"), min_keys, "component"
    ).unionByName(isolated)
    return fingerprints.join(groups.drop("component"), "fingerprint")


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: the bits set in the XXH64 of more than half of its shingles, duplicates included.

    A shingle is ``shingle_words`` consecutive lowercased words joined by spaces. A shorter text is a single shingle.
    """
    hashes, offsets = _hash_shingles(texts, shingle_words)
    hash_bytes = hashes.view(np.uint8).reshape(-1, 8)
    majority_bits = np.zeros((len(texts), 64), bool)
    for bits, start, end in zip(majority_bits, offsets, offsets[1:]):
        bits[:] = (
            np.unpackbits(hash_bytes[start:end], axis=1).sum(axis=0, dtype=np.int32)
            > (end - start) // 2
        )
    return np.packbits(majority_bits, axis=1).view(np.int64).ravel()


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    words, offsets = split_lowercase_words(texts)
    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(
        word_counts - shingle_words + 1, np.minimum(word_counts, 1)
    )
    starts = concat_ranges(offsets[:-1], shingle_counts)
    ends = np.minimum(starts + shingle_words, np.repeat(offsets[1:], shingle_counts))

    joined = (
        pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")
        .cast(pa.binary())[0]
        .as_py()
    )
    byte_offsets = sizes_to_offsets(pc.binary_length(words).to_numpy() + 1)
    spans = zip(memoryview(byte_offsets[starts]), memoryview(byte_offsets[ends] - 1))
    hashes = np.fromiter(
        (xxh64_intdigest(joined[start:end], HASH_SEED) for start, end in spans),
        np.uint64,
        len(starts),
    )
    return hashes, sizes_to_offsets(shingle_counts)
