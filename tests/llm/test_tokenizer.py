import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, strategies
from tokenizers import Tokenizer

from spendmart.llm.tasks import split_batches
from spendmart.llm.tokenizer import (
    DocumentEncoder,
    is_plain_byte_bpe,
    resolve_tokenizer_path,
)
from spendmart.llm.words import WordCache, split_lowercase_words, map_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    edge_case_text_strategy,
    prose,
    split_words,
)

texts_strategy = strategies.lists(edge_case_text_strategy, min_size=1, max_size=6)


def encode_texts(encoder: DocumentEncoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
    return [doc_ids.tolist() for doc_ids in np.split(ids, offsets[1:-1])]


@pytest.fixture(scope="module")
def encoder(tokenizer_path) -> DocumentEncoder:
    return DocumentEncoder(Path(tokenizer_path).read_text("utf-8"), end_id=7)


@given(texts=texts_strategy)
@example(texts=EDGE_CASE_TEXTS[1:])
@example(texts=[""])
def test_per_word_encoding_matches_full_text_encoding(encoder, library_ids, texts):
    assert encode_texts(encoder, texts) == [[*library_ids(text), 7] for text in texts]


def test_non_byte_bpe_tokenizer_falls_back_to_full_text_encoding():
    tokenizer_json = Path(resolve_tokenizer_path("word_bpe_49k.json")).read_text(
        "utf-8"
    )
    assert not is_plain_byte_bpe(json.loads(tokenizer_json))
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        EDGE_CASE_TEXTS[1:], add_special_tokens=False
    )
    assert encode_texts(DocumentEncoder(tokenizer_json, 0), EDGE_CASE_TEXTS[1:]) == [
        [*encoding.ids, 0] for encoding in expected
    ]


@given(texts=texts_strategy)
@example(texts=EDGE_CASE_TEXTS[1:])
def test_splits_words_on_ascii_whitespace(texts):
    words, offsets = split_lowercase_words(pa.array(texts))
    actual = [words[start:end].to_pylist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [split_words(text, lowered=True) for text in texts]


def test_cache_eviction_keeps_recent_words_and_preserves_results():
    cache_misses = []

    def compute_lengths(words: pa.Array) -> pa.Array:
        cache_misses.extend(words.to_pylist())
        return map_words(len, words, pa.int64())

    cache = WordCache(compute_lengths, max_bytes=3000)
    for seed in [*range(20), 0]:
        words = ["always", *prose(seed, 50).split()]
        assert cache(pa.array(words)).to_pylist() == list(map(len, words))
    assert cache_misses.count("always") == 1
    assert len(cache_misses) > len(set(cache_misses))


def test_split_batches_limits_size_without_splitting_texts():
    batch = pa.record_batch({"text": ["aa", "", "bb", "c" * 9, "d", "ee", "ff"]})
    chunks = [
        chunk["text"].to_pylist() for chunk in split_batches([batch], max_bytes=4)
    ]
    assert chunks == [["aa", "", "bb"], ["c" * 9], ["d", "ee"], ["ff"]]
