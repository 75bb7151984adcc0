from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, strategies

from spendmart.llm import queries
from spendmart.llm.bpe import BytePairCodec, decode_documents, encode_documents
from spendmart.llm.tokenizer import TOKEN_IDS_TYPE, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    edge_case_text_strategy,
    documents,
    make_edge_case_documents,
)
from tests.support import assert_same_rows, collect_by_key

pytestmark = pytest.mark.usefixtures("side_by_side")


@pytest.fixture(scope="module")
def codec(tokenizer_path) -> BytePairCodec:
    return BytePairCodec(Path(tokenizer_path).read_text("utf-8"))


@given(texts=strategies.lists(edge_case_text_strategy, min_size=1, max_size=6))
@example(texts=EDGE_CASE_TEXTS[1:])
@example(
    texts=[f"a{chr(code)}'s 1{chr(code)}1 !{chr(code)}  x" for code in range(0x300)]
)
def test_encoding_matches_reference_tokenizer_and_round_trips(
    codec, library_ids, texts
):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(library_ids, texts))
    assert codec.decode(ids).to_pylist() == texts


@given(word=strategies.text("aaeinst.é", min_size=1, max_size=400).map(str.encode))
def test_heap_merge_matches_scan_merge(codec, word):
    assert codec.merge_by_heap(word) == codec.merge_by_scanning(word)


@given(
    ids=strategies.lists(
        strategies.integers(90, 260) | strategies.integers(50_200, 50_300), max_size=12
    )
)
def test_decoding_invalid_utf8_and_unknown_ids_matches_reference_tokenizer(
    codec, library, ids
):
    assert codec.decode(pa.array([ids], TOKEN_IDS_TYPE)).to_pylist() == [
        library.decode(ids, skip_special_tokens=False)
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(
            Path(resolve_tokenizer_path("word_bpe_49k.json")).read_text("utf-8")
        )


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_documents_round_trip(spark, tokenizer_path, library_ids, rows):
    encoded = encode_documents(documents(spark, rows), tokenizer_path)
    assert_same_rows(
        encoded,
        [{"doc_id": doc_id, "token_ids": library_ids(text)} for doc_id, text in rows],
    )
    decoded = decode_documents(encoded, tokenizer_path)
    assert_same_rows(
        decoded, [{"doc_id": doc_id, "text": text or ""} for doc_id, text in rows]
    )


def test_decoding_skips_null_and_out_of_range_ids(spark, tokenizer_path):
    df = spark.sql(
        "VALUES (1, NULL), (2, array(64, NULL, -1, 99999999999, 65)) AS rows(doc_id, token_ids)"
    )
    assert collect_by_key(decode_documents(df, tokenizer_path), "doc_id", "text") == {
        1: "",
        2: "ab",
    }


def test_round_trip_digests_match_reference_tokenizer(
    spark, small_dir, small_corpus, library_ids
):
    def compute_digests(text: str) -> dict:
        ids = library_ids(text)
        ids_digest, text_digest = (
            sha256(data.encode()).hexdigest()
            for data in (",".join(map(str, ids)), text)
        )
        return {
            "n_tokens": len(ids),
            "ids_sha256": ids_digest,
            "decoded_sha256": text_digest,
        }

    expected = [
        {"doc_id": doc_id} | compute_digests(text) for doc_id, text in small_corpus
    ]
    assert_same_rows(queries.bpe_round_trip(spark, small_dir), expected)
