import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, strategies

from spendmart.llm import queries
from spendmart.llm.patched_blocks import (
    BLOCK_SIZE,
    HEADER,
    decode_blocks,
    encode_blocks,
)
from spendmart.llm.tasks import sizes_to_offsets
from spendmart.llm.token_files import (
    ShardReader,
    read_token_files,
    write_shard,
    write_token_files,
)
from tests.llm.support import documents, make_edge_case_documents, prose
from tests.support import assert_same_rows, column, settings

width_and_count_strategy = strategies.tuples(
    strategies.integers(0, 32), strategies.integers(1, 400)
)


def expected_token_rows(rows: list[tuple], library_ids) -> list[dict]:
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    )
    encoded = [np.array([*library_ids(text), 0], "<u4") for _, text in sorted_rows]
    offsets = sizes_to_offsets(list(map(len, encoded))).tolist()
    records = zip(sorted_rows, offsets, encoded)
    return [
        {"doc_id": id, "start": start, "token_ids": ids.tobytes()}
        for (id, _), start, ids in records
    ]


@given(
    runs=strategies.lists(width_and_count_strategy, min_size=1, max_size=6),
    percentile=strategies.sampled_from([0, 50, 90, 99, 100]),
)
def test_blocks_round_trip_at_any_bit_width(runs, percentile):
    rng = np.random.default_rng(0)
    values = np.concatenate(
        [rng.integers(2**bits - 1 >> 1, 2**bits, count) for bits, count in runs]
    )
    data, sizes = encode_blocks(values, percentile)
    assert (
        decode_blocks(data, sizes_to_offsets(sizes)[:-1])[: len(values)].tolist()
        == values.tolist()
    )


def test_outlier_is_stored_as_pfor_exception_without_increasing_bit_width():
    values = 1_000_000 + np.arange(BLOCK_SIZE) % 8
    values[77] = 2**32 - 1
    data, _ = encode_blocks(values, percentile=90)
    assert data[: HEADER.itemsize].view(HEADER).item() == (1_000_000, 3, 1, 4)
    assert len(data) == HEADER.itemsize + 3 * BLOCK_SIZE // 8 + 1 + 4


def test_shard_reader_supports_range_reads_and_rejects_truncated_shards():
    ids = np.random.default_rng(0).zipf(1.3, 3000).clip(0, 2**32 - 1).astype("<u4")
    batches = iter(
        [
            (pa.array([id]), chunk, sizes_to_offsets([len(chunk)]))
            for id, chunk in enumerate(np.split(ids, 6))
        ]
    )
    stream = pa.BufferOutputStream()
    assert write_shard(stream, batches, percentile=90, enough=2400)["n_tokens"] == 2500
    assert len(list(batches)) == 1

    content = stream.getvalue()
    reader = ShardReader(pa.BufferReader(content))
    for start, end in [(0, 2500), (0, 1), (255, 257), (256, 512), (2499, 2500)]:
        assert reader.ids(start, end).tolist() == ids[start:end].tolist()
    with pytest.raises(IndexError):
        reader.ids(2400, 2501)
    with pytest.raises(ValueError, match="not a complete shard"):
        ShardReader(pa.BufferReader(content[:-1]))


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_token_files_contain_all_documents_in_order(
    spark, tmp_path, tokenizer_path, library_ids, rows
):
    output_dir = tmp_path / "token files"
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        manifest_df = write_token_files(
            documents(spark, rows), output_dir, tokenizer_path
        )
    assert column(manifest_df, "file") == sorted(
        file.name for file in output_dir.glob("*.pfor")
    )
    assert manifest_df.count() > 1 or not rows

    # Simulate a partial file left behind by a task attempt on a lost executor.
    (output_dir / "shard-00000000-000000-unfinished.pfor").write_bytes(b"half a block")
    assert_same_rows(
        read_token_files(spark, output_dir), expected_token_rows(rows, library_ids)
    )
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), output_dir, tokenizer_path)


def test_null_id_documents_are_distributed_across_shards_in_order(
    spark, tmp_path, tokenizer_path, library_ids
):
    rows = [(None, prose(seed, 20)) for seed in range(100)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        manifest_df = write_token_files(
            documents(spark, rows), tmp_path, tokenizer_path
        )
    assert max(column(manifest_df, "n_docs")) < len(rows) / 3
    assert_same_rows(
        read_token_files(spark, tmp_path), expected_token_rows(rows, library_ids)
    )


def test_stored_sample_checksums_match_reference_tokenizer(
    spark, small_dir, small_corpus, library_ids
):
    expected = expected_token_rows(small_corpus, library_ids)
    for row in expected:
        row |= {
            "n_tokens": len(row["token_ids"]) // 4,
            "ids_crc32": zlib.crc32(row.pop("token_ids")),
        }
    assert_same_rows(queries.stored_token_ids(spark, small_dir), expected)
