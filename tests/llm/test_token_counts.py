import re
import struct

import pytest
from hypothesis import given, strategies
from sentencepiece import SentencePieceProcessor

from spendmart.llm import queries
from spendmart.llm.token_counts import (
    ForwardTrie,
    PieceTable,
    count_tokens,
    read_piece_scores,
)
from spendmart.llm.tokenizer import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    prose,
)
from tests.support import assert_same_rows, collect_by_key

piece_strategy = strategies.text("abé", min_size=1, max_size=4)


def reference_token_count(text: str, scores: dict[str, float]) -> int:
    """Count tokens with uncached Viterbi segmentation of the full text, trying every piece at every position."""
    unknown_score = min(scores.values()) - 10
    max_piece_length = max(map(len, scores))
    best = [(0.0, 0)]
    for end in range(1, len(text) + 1):
        starts = (
            start
            for start in range(max(end - max_piece_length, 0), end)
            if text[start:end] in scores
        )
        candidates = [
            (best[start][0] - scores[text[start:end]], best[start][1] + 1)
            for start in starts
        ]
        if text[end - 1] not in scores:
            candidates.append(
                (best[-1][0] - unknown_score, best[-1][1] + len(text[end - 1].encode()))
            )
        best.append(min(candidates))
    return best[-1][1]


def make_unigram_model(scores: dict[str, float]) -> bytes:
    """Serialize a SentencePiece model protobuf with the given pieces, byte fallback and no normalization."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    normal_pieces = (
        encode_piece(text.replace(" ", "▁"), score, 1) for text, score in scores.items()
    )
    byte_pieces = (encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256))
    byte_fallback = encode_field(2, b"\x98\x02\x01")
    keep_spaces = encode_field(3, b"\x20\x00")
    return b"".join(
        [
            encode_piece("<unk>", 0, 2),
            *byte_pieces,
            *normal_pieces,
            byte_fallback,
            keep_spaces,
        ]
    )


@given(
    scores=strategies.dictionaries(
        piece_strategy, strategies.integers(-6, -1).map(float), min_size=1, max_size=12
    ),
    words=strategies.lists(strategies.text("abé", max_size=12), max_size=12),
)
def test_trie_counts_match_per_word_segmentation(scores, words):
    trie = ForwardTrie(PieceTable(scores))
    assert list(map(trie.insert, words)) == [
        reference_token_count(word, scores) for word in words
    ]
    assert len(trie) == len(
        {word[: end + 1] for word in words for end in range(len(word))}
    )


def test_prefers_most_likely_segmentation_over_shortest():
    trie = ForwardTrie(PieceTable({"a": -1.0, "b": -1.0, "ab": -5.0, "ba": -2.0}))
    assert (trie.insert("ab"), trie.insert("ba")) == (2, 1)


def test_counts_match_sentencepiece_for_unigram_model(tmp_path):
    path = tmp_path / "unigram.model"
    path.write_bytes(
        make_unigram_model(
            read_piece_scores(resolve_tokenizer_path(queries.SENTENCEPIECE_FILE))
        )
    )
    model = SentencePieceProcessor(model_file=str(path))
    trie = ForwardTrie(PieceTable(read_piece_scores(str(path))))
    for text in [*EDGE_CASE_TEXTS[2:-2], *(prose(seed, 40) for seed in range(20))]:
        assert trie.insert(f" {text}".replace("▁", " ")) == len(model.encode(text))


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_counts_match_full_text_segmentation(spark, rows):
    scores = read_piece_scores(resolve_tokenizer_path(queries.SENTENCEPIECE_FILE))

    def expected_counts(text: str | None) -> dict:
        normalized = f" {text}".replace("▁", " ") if text else ""
        return {
            "n_pre_tokens": len(re.findall(" +", normalized)),
            "n_tokens": reference_token_count(normalized, scores),
        }

    assert_same_rows(
        count_tokens(documents(spark, rows), scores),
        [{"doc_id": id} | expected_counts(text) for id, text in rows],
    )


def test_counts_approximate_source_sentencepiece_model(spark, small_dir, small_corpus):
    counts = collect_by_key(
        queries.unigram_token_counts(spark, small_dir), "doc_id", "n_tokens"
    )
    model = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.SENTENCEPIECE_FILE)
    )
    assert counts.keys() == dict(small_corpus).keys()
    assert sum(counts.values()) == pytest.approx(
        sum(len(model.encode(text)) for _, text in small_corpus), rel=0.05
    )
